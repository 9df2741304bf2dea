-- Grid slots each upcoming confirmed booking could move to, its own seat discounted.
WITH targets AS (
  SELECT booking_id, site_id, booking_date, slot_min FROM bookings
  WHERE status = 'confirmed'
    AND booking_date >= CAST(timezone('Europe/Rome', TIMESTAMPTZ '2025-07-01 00:00:00+00') AS DATE)
),
occ AS (
  SELECT site_id, booking_date, slot_min, count(*) AS n FROM bookings WHERE status = 'confirmed' GROUP BY ALL
),
opts AS (
  SELECT t.booking_id, t.site_id, t.booking_date, t.slot_min AS own, CAST(g.slot AS INTEGER) AS slot_min
  FROM targets t CROSS JOIN (SELECT unnest(generate_series(540, 1170, 30)) AS slot) g
)
SELECT p.booking_id, p.slot_min,
       coalesce(o.n, 0) - CASE WHEN p.slot_min = p.own THEN 1 ELSE 0 END AS taken,
       coalesce(o.n, 0) - CASE WHEN p.slot_min = p.own THEN 1 ELSE 0 END < 2 AS selectable,
       p.slot_min = p.own AS is_current
FROM opts p LEFT JOIN occ o ON o.site_id = p.site_id AND o.booking_date = p.booking_date AND o.slot_min = p.slot_min
