-- Occupancy, remaining seats and state of every grid slot of every site and day.
WITH sites AS (SELECT DISTINCT site_id FROM bookings WHERE site_id IS NOT NULL),
days AS (
  SELECT s.site_id, CAST(d.day AS DATE) AS booking_date
  FROM sites s CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-07-31', INTERVAL 1 DAY)) AS day) d
),
grid AS (
  SELECT site_id, booking_date, CAST(t.slot AS INTEGER) AS slot_min
  FROM days CROSS JOIN (SELECT unnest(generate_series(540, 1170, 30)) AS slot) t
),
occ AS (
  SELECT site_id, booking_date, slot_min, count(*) AS n
  FROM bookings WHERE status = 'confirmed' GROUP BY ALL
),
closed AS (
  SELECT DISTINCT d.site_id, d.booking_date
  FROM days d JOIN closures c ON c.site_id = d.site_id AND d.booking_date BETWEEN c.start_date AND c.end_date
),
blocked AS (
  SELECT DISTINCT site_id, block_date, slot AS slot_min
  FROM (SELECT site_id, block_date, unnest(generate_series(start_min, end_min - 30, 30)) AS slot
        FROM time_blocks WHERE end_min - start_min >= 30)
)
SELECT g.site_id, g.booking_date, g.slot_min,
       coalesce(o.n, 0) AS occupied,
       greatest(0, 2 - coalesce(o.n, 0)) AS remaining,
       CASE WHEN isodow(g.booking_date) IN (1, 7) THEN 'closed_weekday'
            WHEN c.site_id IS NOT NULL THEN 'closure'
            WHEN b.site_id IS NOT NULL THEN 'blocked'
            WHEN coalesce(o.n, 0) >= 2 THEN 'full'
            ELSE 'open' END AS state
FROM grid g
LEFT JOIN occ o ON o.site_id = g.site_id AND o.booking_date = g.booking_date AND o.slot_min = g.slot_min
LEFT JOIN closed c ON c.site_id = g.site_id AND c.booking_date = g.booking_date
LEFT JOIN blocked b ON b.site_id = g.site_id AND b.block_date = g.booking_date AND b.slot_min = g.slot_min
