-- Monthly confirmed and cancelled bookings and revenue per site.
SELECT site_id, CAST(date_trunc('month', booking_date) AS DATE) AS month,
       count(*) FILTER (WHERE status = 'confirmed') AS confirmed,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       CAST(coalesce(sum(price) FILTER (WHERE status = 'confirmed'), 0) AS DECIMAL(20, 2)) AS revenue,
       CASE WHEN count(*) FILTER (WHERE status IN ('confirmed', 'cancelled')) > 0
            THEN count(*) FILTER (WHERE status = 'cancelled') / count(*) FILTER (WHERE status IN ('confirmed', 'cancelled')) END AS cancel_rate
FROM bookings GROUP BY ALL
