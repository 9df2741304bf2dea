-- Outbox jobs per site, kind and status with attempts and errors.
SELECT site_id, kind, status, count(*) AS jobs, CAST(sum(attempts) AS BIGINT) AS attempts_total,
       max(attempts) AS max_attempts, count(last_error) AS with_error
FROM notification_jobs GROUP BY ALL
