-- Upcoming reachable bookings per site and lead, and how many have a live reminder, as of 2025-07-01 00:00 UTC.
WITH b AS (
  SELECT b.* FROM bookings b JOIN customers c ON c.customer_id = b.customer_id
  WHERE b.status = 'confirmed' AND CASE WHEN c.phone IS NULL OR starts_with(c.phone, 'MANUAL-') OR length(regexp_replace(c.phone, '[^0-9]', '', 'g')) < 8 THEN NULL ELSE 'cliente_' || regexp_replace(c.phone, '[^0-9]', '', 'g') END IS NOT NULL
),
e AS (
  SELECT b.site_id, l.lead,
         l.lead || '-' || b.booking_id || '-' || strftime(b.booking_date, '%Y-%m-%d') || '-'
           || lpad(CAST(b.slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(b.slot_min % 60 AS VARCHAR), 2, '0') || ':00' AS k
  FROM b CROSS JOIN (VALUES ('24h', 1440), ('1h', 60)) l(lead, minutes)
  WHERE timezone('Europe/Rome', CAST(b.booking_date AS TIMESTAMP) + b.slot_min * INTERVAL 1 MINUTE) - l.minutes * INTERVAL 1 MINUTE
        > TIMESTAMPTZ '2025-07-01 00:00:00+00'
)
SELECT site_id, lead, count(*) AS eligible,
       count(*) FILTER (WHERE k IN (SELECT dedupe_key FROM notification_jobs WHERE status IN ('pending', 'processing'))) AS covered
FROM e GROUP BY site_id, lead
