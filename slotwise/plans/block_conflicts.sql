-- Confirmed bookings whose start lies in a same-day block, with the block count.
SELECT b.booking_id, b.site_id, b.booking_date, b.slot_min, count(DISTINCT t.block_id) AS blocks
FROM bookings b JOIN time_blocks t
  ON t.site_id = b.site_id AND t.block_date = b.booking_date
 AND t.start_min <= b.slot_min AND b.slot_min < t.end_min
WHERE b.status = 'confirmed'
GROUP BY b.booking_id, b.site_id, b.booking_date, b.slot_min
