-- Jobs that had not ended an hour after their start.
WITH ev AS (
  SELECT log, line_no, json_extract_string(line, '$.Event') AS event,
         CAST(json_extract(line, '$."Job ID"') AS BIGINT) AS job_id,
         CAST(json_extract(line, '$."Submission Time"') AS BIGINT) AS submission_time,
         CAST(json_extract(line, '$."Completion Time"') AS BIGINT) AS completion_time
  FROM log_lines
  WHERE json_extract_string(line, '$.Event') IN ('SparkListenerJobStart', 'SparkListenerJobEnd')
), jobs AS (
  SELECT log, job_id, arg_max(submission_time, line_no) FILTER (WHERE event = 'SparkListenerJobStart') AS s,
         arg_max(completion_time, line_no) FILTER (WHERE event = 'SparkListenerJobEnd') AS c
  FROM ev WHERE job_id IS NOT NULL GROUP BY log, job_id
)
SELECT log, job_id, s AS submission_time FROM jobs
WHERE s IS NOT NULL AND (c IS NULL OR c > s + 3600000)
  AND (SELECT max(CASE WHEN event = 'SparkListenerJobStart' THEN submission_time ELSE completion_time END) FROM ev) > s + 3600000
