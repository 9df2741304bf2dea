-- Stale processing claims returned to the queue as of 2025-07-01 00:00 UTC.
SELECT job_id, 'pending' AS status, CAST(NULL AS TIMESTAMPTZ) AS claimed_at, attempts,
       CASE WHEN last_error IS NULL THEN 'recovered after processing timeout'
            ELSE last_error || chr(10) || 'recovered after processing timeout' END AS last_error
FROM notification_jobs
WHERE status = 'processing' AND claimed_at < TIMESTAMPTZ '2025-06-30 23:50:00+00' AND attempts < 5
