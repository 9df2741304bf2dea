-- Offered and used seats per site, ISO weekday and slot over open seat-days.
WITH sites AS (SELECT DISTINCT site_id FROM bookings WHERE site_id IS NOT NULL),
days AS (
  SELECT s.site_id, CAST(d.day AS DATE) AS booking_date
  FROM sites s CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-06-30', INTERVAL 1 DAY)) AS day) d
  WHERE isodow(CAST(d.day AS DATE)) BETWEEN 2 AND 6
),
open_days AS (
  SELECT * FROM days d WHERE NOT EXISTS (
    SELECT 1 FROM closures c WHERE c.site_id = d.site_id AND d.booking_date BETWEEN c.start_date AND c.end_date)
),
grid AS (
  SELECT site_id, booking_date, CAST(t.slot AS INTEGER) AS slot_min
  FROM open_days CROSS JOIN (SELECT unnest(generate_series(540, 1170, 30)) AS slot) t
),
blocked AS (
  SELECT DISTINCT site_id, block_date, slot AS slot_min
  FROM (SELECT site_id, block_date, unnest(generate_series(start_min, end_min - 30, 30)) AS slot
        FROM time_blocks WHERE end_min - start_min >= 30)
),
occ AS (
  SELECT site_id, booking_date, slot_min, count(*) AS n FROM bookings WHERE status = 'confirmed' GROUP BY ALL
)
SELECT g.site_id, CAST(isodow(g.booking_date) AS INTEGER) AS iso_weekday, g.slot_min,
       2 * count(*) AS offered, sum(least(2, coalesce(o.n, 0))) AS used,
       sum(least(2, coalesce(o.n, 0))) / (2 * count(*)) AS utilization
FROM grid g
LEFT JOIN occ o ON o.site_id = g.site_id AND o.booking_date = g.booking_date AND o.slot_min = g.slot_min
WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.site_id = g.site_id AND b.block_date = g.booking_date AND b.slot_min = g.slot_min)
GROUP BY ALL
