-- One row per change with its copy count and whether the booking's numbering has gaps.
WITH per AS (
  SELECT booking_id, change_seq, any_value(site_id) AS site_id, any_value(changed_at) AS changed_at,
         any_value(received_at) AS received_at, any_value(op) AS op, any_value(new_date) AS new_date,
         any_value(new_slot_min) AS new_slot_min, any_value(new_status) AS new_status, count(*) AS copies
  FROM booking_changes GROUP BY booking_id, change_seq
)
SELECT per.*, (count(*) OVER w <> max(change_seq) OVER w + 1) OR (min(change_seq) OVER w <> 0) AS missing_seq
FROM per WINDOW w AS (PARTITION BY booking_id)
