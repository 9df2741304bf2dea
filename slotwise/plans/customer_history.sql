-- Booking totals, spend and date span per customer.
SELECT c.customer_id, c.site_id,
       count(b.booking_id) AS bookings,
       count(b.booking_id) FILTER (WHERE b.status = 'confirmed') AS confirmed,
       count(b.booking_id) FILTER (WHERE b.status = 'cancelled') AS cancelled,
       CAST(coalesce(sum(b.price) FILTER (WHERE b.status = 'confirmed'), 0) AS DECIMAL(20, 2)) AS spend,
       min(b.booking_date) AS first_date, max(b.booking_date) AS last_date
FROM customers c LEFT JOIN bookings b ON b.customer_id = c.customer_id
GROUP BY c.customer_id, c.site_id
