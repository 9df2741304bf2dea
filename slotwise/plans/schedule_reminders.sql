-- Reminders of creations and moves with a send time still ahead.
WITH d AS (SELECT DISTINCT ON (booking_id, change_seq) * FROM booking_changes ORDER BY booking_id, change_seq),
classified AS (
  SELECT d.*, trim(concat_ws(' ', c.first_name, c.last_name)) AS customer_name, CASE WHEN c.phone IS NULL OR starts_with(c.phone, 'MANUAL-') OR length(regexp_replace(c.phone, '[^0-9]', '', 'g')) < 8 THEN NULL ELSE 'cliente_' || regexp_replace(c.phone, '[^0-9]', '', 'g') END AS ext,
    CASE WHEN d.op = 'INSERT' AND d.new_status = 'confirmed' THEN 'created'
         WHEN d.op = 'UPDATE' AND d.new_status = 'cancelled' AND d.old_status IS DISTINCT FROM d.new_status THEN 'cancelled'
         WHEN d.op = 'UPDATE' AND d.new_status = 'confirmed'
              AND (d.old_date IS DISTINCT FROM d.new_date OR d.old_slot_min IS DISTINCT FROM d.new_slot_min) THEN 'moved' END AS change_type
  FROM d JOIN customers c ON c.customer_id = d.customer_id
),
kept AS (SELECT * FROM classified WHERE change_type IS NOT NULL),
rem_all AS (
  SELECT l.prefix || '-' || booking_id || '-' || strftime(new_date, '%Y-%m-%d') || '-' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0') || ':00' AS dedupe_key,
         site_id, l.kind, booking_id, 'customer' AS recipient_type, ext AS recipient_external_id,
         timezone('Europe/Rome', CAST(new_date AS TIMESTAMP) + new_slot_min * INTERVAL 1 MINUTE) - l.minutes * INTERVAL 1 MINUTE AS scheduled_for, change_seq, changed_at,
         'Appointment reminder' AS title,
         CASE WHEN l.kind = 'reminder_24h' THEN 'Tomorrow at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0') || ' we expect you at site ' || CAST(site_id AS VARCHAR) || '.'
              ELSE 'In one hour, at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0') || ' on ' || strftime(new_date, '%d/%m/%Y') || ', we expect you.' END AS message
  FROM kept CROSS JOIN (VALUES ('reminder_24h', '24h', 1440), ('reminder_1h', '1h', 60)) l(kind, prefix, minutes)
  WHERE change_type IN ('created', 'moved') AND ext IS NOT NULL
    AND timezone('Europe/Rome', CAST(new_date AS TIMESTAMP) + new_slot_min * INTERVAL 1 MINUTE) - l.minutes * INTERVAL 1 MINUTE > changed_at
),
reminders AS (SELECT * FROM rem_all QUALIFY row_number() OVER (PARTITION BY dedupe_key ORDER BY changed_at, change_seq) = 1)
SELECT dedupe_key, site_id, kind, booking_id, recipient_type, recipient_external_id, scheduled_for, change_seq FROM reminders
