-- Cancellations per site and how long before the appointment they came.
WITH d AS (SELECT DISTINCT ON (booking_id, change_seq) * FROM booking_changes ORDER BY booking_id, change_seq),
c AS (
  SELECT site_id,
         (epoch_us(timezone('Europe/Rome', CAST(new_date AS TIMESTAMP) + new_slot_min * INTERVAL 1 MINUTE))
          - epoch_us(changed_at)) / 3600000000.0 AS lead_h
  FROM d WHERE op = 'UPDATE' AND new_status = 'cancelled' AND old_status IS DISTINCT FROM new_status
)
SELECT site_id, count(*) AS cancellations, count(*) FILTER (WHERE lead_h < 24) AS under_24h,
       count(*) FILTER (WHERE lead_h < 0) AS after_start, avg(lead_h) AS avg_lead_hours
FROM c GROUP BY site_id
