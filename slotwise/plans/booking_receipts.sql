-- Confirmation record of every agenda booking, with the Italian long date.
SELECT b.booking_id, trim(c.first_name || ' ' || c.last_name) AS full_name, b.service, b.price,
       ['lunedì', 'martedì', 'mercoledì', 'giovedì', 'venerdì', 'sabato', 'domenica'][isodow(b.booking_date)]
         || ' ' || CAST(day(b.booking_date) AS VARCHAR) || ' '
         || ['gennaio', 'febbraio', 'marzo', 'aprile', 'maggio', 'giugno', 'luglio', 'agosto', 'settembre',
             'ottobre', 'novembre', 'dicembre'][month(b.booking_date)]
         || ' ' || CAST(year(b.booking_date) AS VARCHAR) AS long_date,
       lpad(CAST(b.slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(b.slot_min % 60 AS VARCHAR), 2, '0') AS time_label,
       CASE WHEN c.phone IS NULL OR starts_with(c.phone, 'MANUAL-') THEN '' ELSE c.phone END AS phone
FROM bookings b JOIN customers c ON c.customer_id = b.customer_id
WHERE b.status = 'confirmed'
