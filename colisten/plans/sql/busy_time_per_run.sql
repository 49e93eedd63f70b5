-- Per log: how long at least one job ran, and the most jobs at the same moment.
WITH ev AS (
  SELECT log, line_no, json_extract_string(line, '$.Event') AS event,
         CAST(json_extract(line, '$."Job ID"') AS BIGINT) AS job_id,
         CAST(json_extract(line, '$."Submission Time"') AS BIGINT) AS submission_time,
         CAST(json_extract(line, '$."Completion Time"') AS BIGINT) AS completion_time
  FROM log_lines
), jobs AS (
  SELECT log, job_id, arg_max(submission_time, line_no) FILTER (WHERE event = 'SparkListenerJobStart') AS s,
         arg_max(completion_time, line_no) FILTER (WHERE event = 'SparkListenerJobEnd') AS c
  FROM ev WHERE job_id IS NOT NULL GROUP BY log, job_id HAVING s < c
), ordered AS (
  SELECT log, s, c, max(c) OVER (PARTITION BY log ORDER BY s, c ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached
  FROM jobs
), busy AS (
  SELECT log, sum(greatest(c - greatest(s, coalesce(reached, s)), 0)) AS busy_ms FROM ordered GROUP BY log
), starts AS (
  SELECT a.log, a.s, count(*) AS n
  FROM (SELECT DISTINCT log, s FROM jobs) a JOIN jobs b ON a.log = b.log AND b.s <= a.s AND a.s < b.c GROUP BY ALL
), peaks AS (
  SELECT log, max(n) AS peak_jobs, arg_min(s, (-n, s)) AS peak_start FROM starts GROUP BY log
)
SELECT log, coalesce(busy_ms, 0)::BIGINT AS busy_ms, coalesce(peak_jobs, 0) AS peak_jobs, peak_start
FROM (SELECT DISTINCT log FROM log_lines) LEFT JOIN busy USING (log) LEFT JOIN peaks USING (log)
