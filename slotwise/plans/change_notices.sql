-- Immediate notices of classified changes, first change per dedupe key.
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
notice_all AS (
  SELECT 'admin-new-' || booking_id AS dedupe_key, site_id, 'new_booking' AS kind, booking_id, 'admin' AS recipient_type,
         CAST(NULL AS VARCHAR) AS recipient_external_id, changed_at AS scheduled_for, change_seq, changed_at,
         'New booking' AS title, customer_name || ' — ' || strftime(new_date, '%d/%m/%Y') || ' at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0') AS message
  FROM kept WHERE change_type = 'created'
  UNION ALL
  SELECT 'admin-moved-' || booking_id || '-' || strftime(timezone('UTC', changed_at), '%Y%m%d%H%M%S') || lpad(CAST(CAST((epoch_us(changed_at) // 1000) % 1000 AS INTEGER) AS VARCHAR), 3, '0'), site_id, 'booking_moved', booking_id, 'admin', NULL, changed_at, change_seq, changed_at,
         'Booking moved', customer_name || ' moved to ' || strftime(new_date, '%d/%m/%Y') || ' at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0')
  FROM kept WHERE change_type = 'moved'
  UNION ALL
  SELECT 'customer-moved-' || booking_id || '-' || strftime(timezone('UTC', changed_at), '%Y%m%d%H%M%S') || lpad(CAST(CAST((epoch_us(changed_at) // 1000) % 1000 AS INTEGER) AS VARCHAR), 3, '0'), site_id, 'customer_moved', booking_id, 'customer', ext, changed_at, change_seq, changed_at,
         'Appointment updated', 'Your appointment was moved to ' || strftime(new_date, '%d/%m/%Y') || ' at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0') || '.'
  FROM kept WHERE change_type = 'moved' AND ext IS NOT NULL
  UNION ALL
  SELECT 'admin-cancelled-' || booking_id || '-' || strftime(timezone('UTC', changed_at), '%Y%m%d%H%M%S') || lpad(CAST(CAST((epoch_us(changed_at) // 1000) % 1000 AS INTEGER) AS VARCHAR), 3, '0'), site_id, 'booking_cancelled', booking_id, 'admin', NULL, changed_at, change_seq, changed_at,
         'Booking cancelled', customer_name || ' cancelled ' || strftime(new_date, '%d/%m/%Y') || ' at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0')
  FROM kept WHERE change_type = 'cancelled'
  UNION ALL
  SELECT 'customer-cancelled-' || booking_id || '-' || strftime(timezone('UTC', changed_at), '%Y%m%d%H%M%S') || lpad(CAST(CAST((epoch_us(changed_at) // 1000) % 1000 AS INTEGER) AS VARCHAR), 3, '0'), site_id, 'customer_cancelled', booking_id, 'customer', ext, changed_at, change_seq, changed_at,
         'Appointment cancelled', 'Your appointment of ' || strftime(new_date, '%d/%m/%Y') || ' at ' || lpad(CAST(new_slot_min // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(new_slot_min % 60 AS VARCHAR), 2, '0') || ' was cancelled.'
  FROM kept WHERE change_type = 'cancelled' AND ext IS NOT NULL
),
notices AS (SELECT * FROM notice_all QUALIFY row_number() OVER (PARTITION BY dedupe_key ORDER BY changed_at, change_seq) = 1)
SELECT dedupe_key, site_id, kind, booking_id, recipient_type, recipient_external_id, scheduled_for, change_seq, title, message FROM notices
