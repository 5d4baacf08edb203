-- outages of jobs
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY update_timestamp DESC, CASE return_status WHEN 'FAILURE' THEN 3 WHEN 'SUCCESS' THEN 2 WHEN 'PROCESSING' THEN 1 ELSE 0 END DESC, return_message DESC NULLS LAST) AS rn,
    min(update_timestamp) OVER (PARTITION BY run_id) AS started_at, max(update_timestamp) OVER (PARTITION BY run_id) AS updated_at,
    count(*) OVER (PARTITION BY run_id) AS events FROM run_log
), states AS (
SELECT run_id, process_id, logger, trigger_type, return_status AS status, return_message AS message, started_at, updated_at, CAST(events AS BIGINT) AS events
FROM ranked WHERE rn = 1 AND return_status IN ('SUCCESS', 'FAILURE')
), turns AS (
  SELECT *, status = 'FAILURE' AND coalesce(lag(status) OVER w, 'SUCCESS') = 'SUCCESS' AS begins FROM states
  WINDOW w AS (PARTITION BY process_id, logger ORDER BY started_at, run_id)
), numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY process_id, logger ORDER BY started_at, run_id) AS outage FROM turns)
SELECT process_id, logger, arg_min(run_id, (started_at, run_id)) FILTER (status = 'FAILURE') AS first_run_id,
  arg_min(updated_at, (started_at, run_id)) FILTER (status = 'FAILURE') AS failed_at, count_if(status = 'FAILURE')::BIGINT AS failures,
  (max((started_at, run_id, message)) FILTER (status = 'FAILURE'))[3] AS last_message,
  arg_min(run_id, (started_at, run_id)) FILTER (status = 'SUCCESS') AS recovered_run_id, arg_min(updated_at, (started_at, run_id)) FILTER (status = 'SUCCESS') AS recovered_at
FROM numbered WHERE outage > 0 GROUP BY process_id, logger, outage
