-- Periods in which a booking held a date, slot and status.
WITH c AS (SELECT DISTINCT ON (booking_id, change_seq) * FROM booking_changes),
runs AS (
  SELECT *, lag(struct_pack(d := new_date, s := new_slot_min, t := new_status)) OVER w AS held
  FROM c WINDOW w AS (PARTITION BY booking_id ORDER BY change_seq)),
starts AS (SELECT * FROM runs WHERE held IS NULL OR held.d <> new_date OR held.s <> new_slot_min OR held.t <> new_status)
SELECT booking_id, row_number() OVER w AS period, site_id, new_date AS booking_date, new_slot_min AS slot_min, new_status AS status,
  changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY booking_id ORDER BY change_seq)
