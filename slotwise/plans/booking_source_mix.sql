-- Staff-entered and self-service confirmed bookings per site and month.
SELECT site_id, CAST(date_trunc('month', booking_date) AS DATE) AS month,
       count(*) FILTER (WHERE booking_source = 'salon') AS salon,
       count(*) FILTER (WHERE booking_source = 'customer') AS customer,
       count(*) AS confirmed,
       count(*) FILTER (WHERE booking_source = 'salon') / count(*) AS salon_share
FROM bookings WHERE status = 'confirmed' GROUP BY ALL
