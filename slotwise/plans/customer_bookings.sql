-- Each customer's confirmed bookings by date, slot and id.
SELECT b.customer_id,
       CAST(row_number() OVER (PARTITION BY b.customer_id ORDER BY b.booking_date, b.slot_min, b.booking_id) AS INTEGER) AS position,
       b.booking_id, b.site_id, b.booking_date, b.slot_min, b.service, b.price
FROM bookings b
WHERE b.status = 'confirmed' AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
