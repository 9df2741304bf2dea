-- Regular customers away longer than ever before, with nothing booked.
WITH d AS (SELECT DISTINCT customer_id, booking_date FROM bookings WHERE status = 'confirmed'),
g AS (SELECT *, booking_date - lag(booking_date) OVER (PARTITION BY customer_id ORDER BY booking_date) AS gap FROM d),
v AS (SELECT customer_id, count(*) AS visits, max(booking_date) AS last_visit, max(gap) AS longest_gap FROM g
      WHERE booking_date < DATE '2025-07-01' GROUP BY customer_id HAVING count(*) >= 3)
SELECT c.customer_id, c.site_id, 'cliente_' || regexp_replace(c.phone, '[^0-9]', '', 'g') AS external_id, visits, last_visit, longest_gap,
  DATE '2025-07-01' - last_visit AS days_away
FROM v JOIN customers c USING (customer_id)
WHERE c.phone IS NOT NULL AND NOT starts_with(c.phone, 'MANUAL-') AND length(regexp_replace(c.phone, '[^0-9]', '', 'g')) >= 8
  AND DATE '2025-07-01' - last_visit > longest_gap
  AND NOT EXISTS (SELECT 1 FROM d WHERE d.customer_id = c.customer_id AND d.booking_date >= DATE '2025-07-01')
