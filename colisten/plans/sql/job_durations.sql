WITH ev AS (
  SELECT log, line_no,
         json_extract_string(line, '$.Event') AS event,
         CAST(json_extract(line, '$."Job ID"') AS BIGINT) AS job_id,
         CAST(json_extract(line, '$."Submission Time"') AS BIGINT) AS submission_time,
         CAST(json_extract(line, '$."Completion Time"') AS BIGINT) AS completion_time,
         CAST(json_extract(line, '$."Stage ID"') AS BIGINT) AS stage_id,
         json_extract_string(line, '$."Task End Reason".Reason') AS reason,
         CAST(json_extract(line, '$."Task Info"."Finish Time"') AS BIGINT) AS finish_time,
         CAST(json_extract(line, '$."Task Metrics"."Shuffle Write Metrics"."Shuffle Bytes Written"') AS BIGINT) AS bytes
  FROM log_lines
), jobs AS (
  SELECT log, job_id,
         arg_max(submission_time, line_no) FILTER (WHERE event = 'SparkListenerJobStart') AS s,
         arg_max(completion_time, line_no) FILTER (WHERE event = 'SparkListenerJobEnd') AS c,
         COUNT(*) FILTER (WHERE event = 'SparkListenerJobStart') > 0 AS started,
         COUNT(*) FILTER (WHERE event = 'SparkListenerJobEnd') > 0 AS ended
  FROM ev WHERE event IN ('SparkListenerJobStart', 'SparkListenerJobEnd') AND job_id IS NOT NULL
  GROUP BY log, job_id
)
SELECT log, job_id, s AS submission_time, c AS completion_time, c - s AS duration_ms FROM jobs
