-- Push outcomes applied to processing jobs as of 2025-07-01 00:00 UTC.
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
SELECT job_id, outcome,
  CASE outcome WHEN 'sent' THEN 'sent' WHEN 'retry' THEN 'pending' ELSE 'failed' END AS status,
  CASE WHEN r_ok THEN attempts ELSE attempts + 1 END AS attempts,
  CASE WHEN outcome = 'retry' THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' + least(attempts + 1, 5) * INTERVAL 1 MINUTE ELSE scheduled_for END AS scheduled_for,
  CAST(NULL AS TIMESTAMPTZ) AS claimed_at,
  CASE WHEN r_ok THEN TIMESTAMPTZ '2025-07-01 00:00:00+00' ELSE sent_at END AS sent_at,
  CASE WHEN r_ok THEN pid ELSE provider_message_id END AS provider_message_id,
  CASE WHEN r_ok THEN NULL ELSE substr(r_error, 1, 1500) END AS last_error
FROM applied
