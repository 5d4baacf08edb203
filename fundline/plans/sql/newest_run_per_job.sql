-- newest run per job
SELECT process_id, logger, run_id, status, started_at, updated_at FROM (WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_timestamp DESC, CASE return_status WHEN 'FAILURE' THEN 3 WHEN 'SUCCESS' THEN 2 WHEN 'PROCESSING' THEN 1 ELSE 0 END DESC, return_message DESC NULLS LAST) AS rn,
    min(update_timestamp) OVER (PARTITION BY run_id) AS started_at, max(update_timestamp) OVER (PARTITION BY run_id) AS updated_at,
    count(*) OVER (PARTITION BY run_id) AS events FROM run_log
)
SELECT * FROM (SELECT run_id, process_id, logger, trigger_type, return_status AS status, return_message AS message, started_at, updated_at, CAST(events AS BIGINT) AS events
FROM ranked WHERE rn = 1) s
QUALIFY row_number() OVER (PARTITION BY process_id, logger ORDER BY started_at DESC, run_id DESC) = 1)
