-- The 50 newest jobs of each site.
SELECT site_id, CAST(pos AS INTEGER) AS position, job_id, kind, recipient_type, title, scheduled_for, status, attempts, last_error
FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY job_id DESC) AS pos FROM notification_jobs)
WHERE pos <= 50
