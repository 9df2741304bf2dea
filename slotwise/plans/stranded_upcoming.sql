-- Upcoming confirmed bookings clashing with a closure or a block, per site and verdict.
WITH v AS (
  SELECT b.site_id, b.booking_date,
    CASE WHEN b.status <> 'confirmed' THEN 'ok'
         WHEN EXISTS (SELECT 1 FROM closures c WHERE c.site_id = b.site_id
                      AND b.booking_date BETWEEN c.start_date AND c.end_date) THEN 'closure'
         WHEN EXISTS (SELECT 1 FROM time_blocks t WHERE t.site_id = b.site_id AND t.block_date = b.booking_date
                      AND t.start_min <= b.slot_min AND b.slot_min < t.end_min) THEN 'blocked'
         ELSE 'ok' END AS verdict
  FROM bookings b
  WHERE b.booking_date >= CAST(timezone('Europe/Rome', TIMESTAMPTZ '2025-07-01 00:00:00+00') AS DATE)
)
SELECT site_id, verdict, count(*) AS bookings, min(booking_date) AS first_date
FROM v WHERE verdict IN ('closure', 'blocked') GROUP BY site_id, verdict
