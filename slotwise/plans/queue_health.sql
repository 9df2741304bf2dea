-- Due, retrying, stale and exhausted jobs per site as of 2025-07-01 00:00 UTC.
SELECT site_id,
  count(*) FILTER (WHERE status = 'pending' AND scheduled_for <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND attempts < 5) AS due,
  count(*) FILTER (WHERE status = 'pending' AND attempts BETWEEN 1 AND 4) AS retrying,
  count(*) FILTER (WHERE status = 'processing' AND claimed_at < TIMESTAMPTZ '2025-06-30 23:50:00+00') AS stale,
  count(*) FILTER (WHERE status IN ('pending', 'processing') AND attempts >= 5) AS exhausted,
  min(scheduled_for) FILTER (WHERE status = 'pending' AND scheduled_for <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND attempts < 5) AS oldest_due
FROM notification_jobs GROUP BY site_id
