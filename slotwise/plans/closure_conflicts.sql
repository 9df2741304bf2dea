-- Confirmed bookings inside a closure of their site, with the covering closure count.
SELECT b.booking_id, b.site_id, b.booking_date, count(DISTINCT c.closure_id) AS closures
FROM bookings b JOIN closures c
  ON c.site_id = b.site_id AND b.booking_date BETWEEN c.start_date AND c.end_date
WHERE b.status = 'confirmed'
GROUP BY b.booking_id, b.site_id, b.booking_date
