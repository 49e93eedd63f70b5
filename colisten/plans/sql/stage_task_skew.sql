WITH t AS (
  SELECT log, CAST(json_extract(line, '$."Stage ID"') AS BIGINT) AS stage_id,
         CAST(json_extract(line, '$."Task Info"."Task ID"') AS BIGINT) AS task_id,
         CAST(json_extract(line, '$."Task Info"."Finish Time"') AS BIGINT)
           - CAST(json_extract(line, '$."Task Info"."Launch Time"') AS BIGINT) AS ms
  FROM log_lines WHERE json_extract_string(line, '$.Event') = 'SparkListenerTaskEnd'
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY log, stage_id ORDER BY ms DESC, task_id) AS place
  FROM t WHERE stage_id IS NOT NULL AND ms IS NOT NULL
)
SELECT log, stage_id, COUNT(*) AS tasks, CAST(MEDIAN(ms) AS DOUBLE) AS median_ms, MAX(ms) AS max_ms,
       MAX(ms) / NULLIF(CAST(MEDIAN(ms) AS DOUBLE), 0) AS skew,
       MAX(CASE WHEN place = 1 THEN task_id END) AS slowest_task_id
FROM ranked GROUP BY log, stage_id
