-- Per site and day: closure coverage and the sorted distinct blocked slot starts.
WITH sites AS (SELECT DISTINCT site_id FROM bookings WHERE site_id IS NOT NULL),
days AS (
  SELECT s.site_id, CAST(d.day AS DATE) AS day
  FROM sites s CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-07-31', INTERVAL 1 DAY)) AS day) d
),
blocked AS (
  SELECT site_id, block_date, list_sort(list(DISTINCT slot)) AS times
  FROM (SELECT site_id, block_date, CAST(unnest(generate_series(start_min, end_min - 30, 30)) AS INTEGER) AS slot
        FROM time_blocks WHERE end_min - start_min >= 30)
  GROUP BY site_id, block_date
)
SELECT d.site_id, d.day,
       EXISTS (SELECT 1 FROM closures c WHERE c.site_id = d.site_id AND d.day BETWEEN c.start_date AND c.end_date) AS is_closed,
       coalesce(b.times, CAST([] AS INTEGER[])) AS blocked_times
FROM days d LEFT JOIN blocked b ON b.site_id = d.site_id AND b.block_date = d.day
