-- Pending jobs due as of 2025-07-01 00:00 UTC, at most 50 per site.
SELECT job_id, site_id, CAST(pos AS INTEGER) AS position, scheduled_for, 'processing' AS status,
       TIMESTAMPTZ '2025-07-01 00:00:00+00' AS claimed_at
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY scheduled_for, job_id) AS pos FROM notification_jobs
      WHERE status = 'pending' AND scheduled_for <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND attempts < 5)
WHERE pos <= 50
