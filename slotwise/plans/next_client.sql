-- The next expected agenda booking per site and day, relative to 2025-07-01 00:00 UTC.
WITH now AS (
  SELECT CAST(timezone('Europe/Rome', TIMESTAMPTZ '2025-07-01 00:00:00+00') AS DATE) AS today,
         CAST(hour(timezone('Europe/Rome', TIMESTAMPTZ '2025-07-01 00:00:00+00')) * 60
              + minute(timezone('Europe/Rome', TIMESTAMPTZ '2025-07-01 00:00:00+00')) AS INTEGER) AS now_min
),
ahead AS (
  SELECT b.site_id, b.booking_date, b.booking_id, b.slot_min,
         row_number() OVER (PARTITION BY b.site_id, b.booking_date ORDER BY b.slot_min, b.created_at, b.booking_id) AS rn
  FROM bookings b, now
  WHERE b.status = 'confirmed' AND EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
    AND (b.booking_date > now.today OR (b.booking_date = now.today AND b.slot_min >= now.now_min))
)
SELECT site_id, booking_date, booking_id, slot_min FROM ahead WHERE rn = 1
