-- Reminders of future reachable confirmed bookings not yet in the outbox, as of 2025-07-01 00:00 UTC.
WITH b AS (
  SELECT b.*, CASE WHEN c.phone IS NULL OR starts_with(c.phone, 'MANUAL-') OR length(regexp_replace(c.phone, '[^0-9]', '', 'g')) < 8 THEN NULL ELSE 'cliente_' || regexp_replace(c.phone, '[^0-9]', '', 'g') END AS ext FROM bookings b JOIN customers c ON c.customer_id = b.customer_id WHERE b.status = 'confirmed'
),
r AS (
  SELECT l.prefix || '-' || booking_id || '-' || strftime(booking_date, '%Y-%m-%d') || '-' || lpad(CAST(slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(slot_min % 60 AS VARCHAR), 2, '0') || ':00' AS dedupe_key,
         site_id, l.kind, booking_id, ext AS recipient_external_id,
         timezone('Europe/Rome', CAST(booking_date AS TIMESTAMP) + slot_min * INTERVAL 1 MINUTE) - l.minutes * INTERVAL 1 MINUTE AS scheduled_for
  FROM b CROSS JOIN (VALUES ('reminder_24h', '24h', 1440), ('reminder_1h', '1h', 60)) l(kind, prefix, minutes)
  WHERE ext IS NOT NULL
)
SELECT * FROM r WHERE scheduled_for > TIMESTAMPTZ '2025-07-01 00:00:00+00'
  AND dedupe_key NOT IN (SELECT dedupe_key FROM notification_jobs WHERE dedupe_key IS NOT NULL)
