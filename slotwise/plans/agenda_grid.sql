-- Two seats per grid slot, filled by agenda bookings in creation order.
WITH sites AS (SELECT DISTINCT site_id FROM bookings WHERE site_id IS NOT NULL),
grid AS (
  SELECT s.site_id, CAST(d.day AS DATE) AS booking_date, CAST(t.slot AS INTEGER) AS slot_min, CAST(st.seat AS INTEGER) AS seat
  FROM sites s
  CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-07-31', INTERVAL 1 DAY)) AS day) d
  CROSS JOIN (SELECT unnest(generate_series(540, 1170, 30)) AS slot) t
  CROSS JOIN (SELECT unnest([1, 2]) AS seat) st
),
seated AS (
  SELECT b.site_id, b.booking_date, b.slot_min, b.booking_id,
         row_number() OVER (PARTITION BY b.site_id, b.booking_date, b.slot_min ORDER BY b.created_at, b.booking_id) AS seat
  FROM bookings b
  WHERE b.status = 'confirmed' AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
)
SELECT g.site_id, g.booking_date, g.slot_min, g.seat, s.booking_id
FROM grid g LEFT JOIN seated s
  ON s.site_id = g.site_id AND s.booking_date = g.booking_date AND s.slot_min = g.slot_min AND s.seat = g.seat
