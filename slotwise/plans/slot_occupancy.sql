-- Confirmed bookings per site, date and exact slot minute.
SELECT site_id, booking_date, slot_min, count(*) AS occupied
FROM bookings WHERE status = 'confirmed'
GROUP BY site_id, booking_date, slot_min
