-- Agenda count and revenue of every site and day, zero for empty days.
WITH sites AS (SELECT DISTINCT site_id FROM bookings WHERE site_id IS NOT NULL),
days AS (
  SELECT s.site_id, CAST(d.day AS DATE) AS booking_date
  FROM sites s CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-07-31', INTERVAL 1 DAY)) AS day) d
),
agenda AS (
  SELECT b.site_id, b.booking_date, count(*) AS n, sum(b.price) AS revenue
  FROM bookings b WHERE b.status = 'confirmed' AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
  GROUP BY ALL
)
SELECT d.site_id, d.booking_date, coalesce(a.n, 0) AS bookings,
       CAST(coalesce(a.revenue, 0) AS DECIMAL(20, 2)) AS revenue
FROM days d LEFT JOIN agenda a ON a.site_id = d.site_id AND a.booking_date = d.booking_date
