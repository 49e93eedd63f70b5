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
)
SELECT log, make_timestamp((finish_time // 3600000) * 3600000 * 1000) AS hour_start, COUNT(*) AS tasks,
       CAST(COALESCE(SUM(bytes), 0) AS BIGINT) AS shuffle_bytes
FROM ev WHERE event = 'SparkListenerTaskEnd' AND finish_time IS NOT NULL
GROUP BY log, make_timestamp((finish_time // 3600000) * 3600000 * 1000)
