-- Local date and slot of each booking as a UTC instant, with labels.
SELECT booking_id,
       timezone('Europe/Rome', CAST(booking_date AS TIMESTAMP) + slot_min * INTERVAL 1 MINUTE) AS appointment_at,
       strftime(booking_date, '%d/%m/%Y') AS date_label,
       lpad(CAST(slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(slot_min % 60 AS VARCHAR), 2, '0') AS time_label
FROM bookings
