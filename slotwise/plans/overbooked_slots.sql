-- Slots with more than two confirmed bookings and the bookings involved.
SELECT site_id, booking_date, slot_min, count(*) AS occupied, count(*) - 2 AS extra,
       list_sort(list(booking_id)) AS booking_ids
FROM bookings WHERE status = 'confirmed'
GROUP BY site_id, booking_date, slot_min HAVING count(*) > 2
