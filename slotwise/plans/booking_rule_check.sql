-- Verdict of every booking against closures, then blocks.
SELECT b.booking_id, b.site_id,
  CASE WHEN b.status <> 'confirmed' THEN 'ok'
       WHEN EXISTS (SELECT 1 FROM closures c WHERE c.site_id = b.site_id
                    AND b.booking_date BETWEEN c.start_date AND c.end_date) THEN 'closure'
       WHEN EXISTS (SELECT 1 FROM time_blocks t WHERE t.site_id = b.site_id AND t.block_date = b.booking_date
                    AND t.start_min <= b.slot_min AND b.slot_min < t.end_min) THEN 'blocked'
       ELSE 'ok' END AS verdict
FROM bookings b
