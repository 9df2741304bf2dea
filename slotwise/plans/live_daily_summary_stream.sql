-- Final confirmed counts and revenue per slot and day from the latest change of each booking.
WITH last AS (
  SELECT booking_id, arg_max(site_id, change_seq) AS site_id, arg_max(new_date, change_seq) AS booking_date,
         arg_max(new_slot_min, change_seq) AS slot_min, arg_max(new_status, change_seq) AS status,
         arg_max(price, change_seq) AS price
  FROM booking_changes GROUP BY booking_id
),
slots AS (
  SELECT site_id, booking_date, slot_min, count(*) AS bookings, CAST(sum(price) AS DECIMAL(20, 2)) AS revenue
  FROM last WHERE status = 'confirmed' GROUP BY ALL
)
SELECT *, sum(bookings) OVER (PARTITION BY site_id, booking_date) AS day_bookings,
       CAST(sum(revenue) OVER (PARTITION BY site_id, booking_date) AS DECIMAL(20, 2)) AS day_revenue
FROM slots
