-- Lateness of distinct changes per site and local day of change.
WITH d AS (
  SELECT DISTINCT booking_id, change_seq, site_id, changed_at, received_at FROM booking_changes
)
SELECT site_id, CAST(timezone('Europe/Rome', changed_at) AS DATE) AS change_date, count(*) AS changes,
       count(*) FILTER (WHERE (epoch_us(received_at) - epoch_us(changed_at)) // 1000000 > 3600) AS late,
       CAST(max(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000.0)) AS BIGINT) AS max_delay_s
FROM d GROUP BY ALL
