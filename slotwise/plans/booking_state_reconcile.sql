-- Bookings whose snapshot state and last logged state disagree.
WITH last AS (
  SELECT booking_id, arg_max(new_date, change_seq) AS log_date, arg_max(new_slot_min, change_seq) AS log_slot_min,
         arg_max(new_status, change_seq) AS log_status
  FROM booking_changes GROUP BY booking_id
)
SELECT coalesce(b.booking_id, l.booking_id) AS booking_id,
       CASE WHEN l.booking_id IS NULL THEN 'missing_in_log' WHEN b.booking_id IS NULL THEN 'missing_in_snapshot'
            ELSE 'state_mismatch' END AS issue,
       b.booking_date AS snapshot_date, b.slot_min AS snapshot_slot_min, b.status AS snapshot_status,
       l.log_date, l.log_slot_min, l.log_status
FROM bookings b FULL OUTER JOIN last l ON l.booking_id = b.booking_id
WHERE l.booking_id IS NULL OR b.booking_id IS NULL
   OR b.booking_date IS DISTINCT FROM l.log_date OR b.slot_min IS DISTINCT FROM l.log_slot_min
   OR b.status IS DISTINCT FROM l.log_status
