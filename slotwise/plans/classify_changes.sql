-- Each distinct change of a known customer labelled created, moved or cancelled.
WITH d AS (SELECT DISTINCT ON (booking_id, change_seq) * FROM booking_changes ORDER BY booking_id, change_seq),
classified AS (
  SELECT d.*, trim(concat_ws(' ', c.first_name, c.last_name)) AS customer_name, CASE WHEN c.phone IS NULL OR starts_with(c.phone, 'MANUAL-') OR length(regexp_replace(c.phone, '[^0-9]', '', 'g')) < 8 THEN NULL ELSE 'cliente_' || regexp_replace(c.phone, '[^0-9]', '', 'g') END AS ext,
    CASE WHEN d.op = 'INSERT' AND d.new_status = 'confirmed' THEN 'created'
         WHEN d.op = 'UPDATE' AND d.new_status = 'cancelled' AND d.old_status IS DISTINCT FROM d.new_status THEN 'cancelled'
         WHEN d.op = 'UPDATE' AND d.new_status = 'confirmed'
              AND (d.old_date IS DISTINCT FROM d.new_date OR d.old_slot_min IS DISTINCT FROM d.new_slot_min) THEN 'moved' END AS change_type
  FROM d JOIN customers c ON c.customer_id = d.customer_id
),
kept AS (SELECT * FROM classified WHERE change_type IS NOT NULL)
SELECT booking_id, change_seq, site_id, changed_at, change_type FROM kept
