-- Snapshot rows breaking a declared constraint, one row per table, row and rule.
SELECT DISTINCT * FROM (
  SELECT 'customers' AS table_name, CAST(customer_id AS VARCHAR) AS row_id, 'not_null' AS rule FROM customers WHERE customer_id IS NULL OR site_id IS NULL OR access_token IS NULL OR first_name IS NULL OR last_name IS NULL OR has_pin IS NULL OR is_admin IS NULL OR created_at IS NULL
  UNION ALL
  SELECT 'customers', CAST(customer_id AS VARCHAR), 'duplicate_key' FROM customers WHERE customer_id IN (SELECT customer_id FROM customers GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'bookings' AS table_name, CAST(booking_id AS VARCHAR) AS row_id, 'not_null' AS rule FROM bookings WHERE booking_id IS NULL OR site_id IS NULL OR customer_id IS NULL OR service IS NULL OR price IS NULL OR booking_date IS NULL OR slot_min IS NULL OR status IS NULL OR booking_source IS NULL OR created_at IS NULL
  UNION ALL
  SELECT 'bookings', CAST(booking_id AS VARCHAR), 'duplicate_key' FROM bookings WHERE booking_id IN (SELECT booking_id FROM bookings GROUP BY booking_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'closures' AS table_name, CAST(closure_id AS VARCHAR) AS row_id, 'not_null' AS rule FROM closures WHERE closure_id IS NULL OR site_id IS NULL OR start_date IS NULL OR end_date IS NULL OR created_at IS NULL
  UNION ALL
  SELECT 'closures', CAST(closure_id AS VARCHAR), 'duplicate_key' FROM closures WHERE closure_id IN (SELECT closure_id FROM closures GROUP BY closure_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'time_blocks' AS table_name, CAST(block_id AS VARCHAR) AS row_id, 'not_null' AS rule FROM time_blocks WHERE block_id IS NULL OR site_id IS NULL OR block_date IS NULL OR start_min IS NULL OR end_min IS NULL OR created_at IS NULL
  UNION ALL
  SELECT 'time_blocks', CAST(block_id AS VARCHAR), 'duplicate_key' FROM time_blocks WHERE block_id IN (SELECT block_id FROM time_blocks GROUP BY block_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'notification_jobs' AS table_name, CAST(job_id AS VARCHAR) AS row_id, 'not_null' AS rule FROM notification_jobs WHERE job_id IS NULL OR site_id IS NULL OR kind IS NULL OR recipient_type IS NULL OR title IS NULL OR message IS NULL OR scheduled_for IS NULL OR status IS NULL OR attempts IS NULL OR dedupe_key IS NULL OR created_at IS NULL OR created_seq IS NULL
  UNION ALL
  SELECT 'notification_jobs', CAST(job_id AS VARCHAR), 'duplicate_key' FROM notification_jobs WHERE job_id IN (SELECT job_id FROM notification_jobs GROUP BY job_id HAVING count(*) > 1)
  UNION ALL
  SELECT 'bookings', booking_id, 'bad_enum' FROM bookings WHERE status NOT IN ('confirmed', 'cancelled') OR booking_source NOT IN ('customer', 'salon')
  UNION ALL
  SELECT 'notification_jobs', CAST(job_id AS VARCHAR), 'bad_enum' FROM notification_jobs WHERE status NOT IN ('pending', 'processing', 'sent', 'failed', 'cancelled') OR recipient_type NOT IN ('admin', 'customer', 'all')
  UNION ALL
  SELECT 'closures', closure_id, 'bad_range' FROM closures WHERE end_date < start_date
  UNION ALL
  SELECT 'time_blocks', block_id, 'bad_range' FROM time_blocks WHERE end_min <= start_min
  UNION ALL
  SELECT 'notification_jobs', CAST(job_id AS VARCHAR), 'duplicate_key' FROM notification_jobs WHERE dedupe_key IN (SELECT dedupe_key FROM notification_jobs GROUP BY dedupe_key HAVING count(*) > 1)
  UNION ALL
  SELECT 'bookings', booking_id, 'missing_parent' FROM bookings b WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = b.customer_id)
  UNION ALL
  SELECT 'notification_jobs', CAST(job_id AS VARCHAR), 'missing_parent' FROM notification_jobs j WHERE booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = j.booking_id)
)
