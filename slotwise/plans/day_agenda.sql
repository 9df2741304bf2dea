-- Confirmed bookings with a known customer, ranked within site and day.
SELECT b.site_id, b.booking_date,
       CAST(row_number() OVER (PARTITION BY b.site_id, b.booking_date ORDER BY b.slot_min, b.created_at, b.booking_id) AS INTEGER) AS position,
       b.booking_id, b.slot_min, c.first_name, c.last_name,
       CASE WHEN c.phone IS NULL OR starts_with(c.phone, 'MANUAL-') THEN '' ELSE c.phone END AS phone,
       b.service, b.price, b.status, b.booking_source, coalesce(b.notes, '') AS notes
FROM bookings b JOIN customers c ON c.customer_id = b.customer_id
WHERE b.status = 'confirmed'
