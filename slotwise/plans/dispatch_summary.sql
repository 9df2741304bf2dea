-- Claimed, sent, failed and skipped jobs per dispatcher run.
WITH won AS (
  SELECT job_id, arg_max(run_id, (run_id, ok)) AS run_id, arg_max(ok, (run_id, ok)) AS ok,
         arg_max(provider_message_id, (run_id, ok)) AS pid, arg_max(error, (run_id, ok)) AS error
  FROM (SELECT DISTINCT * FROM delivery_results) GROUP BY job_id
),
applied AS (
  SELECT j.*, w.run_id, w.ok AS r_ok, w.pid, w.error AS r_error,
    CASE WHEN w.ok THEN 'sent' WHEN w.error = 'missing_recipient' THEN 'skipped'
         WHEN j.attempts + 1 >= 5 THEN 'failed' ELSE 'retry' END AS outcome
  FROM notification_jobs j JOIN won w ON w.job_id = j.job_id WHERE j.status = 'processing'
)
SELECT run_id, count(*) AS claimed, count(*) FILTER (WHERE outcome = 'sent') AS sent,
       count(*) FILTER (WHERE outcome IN ('failed', 'retry')) AS failed, count(*) FILTER (WHERE outcome = 'skipped') AS skipped
FROM applied GROUP BY run_id
