-- Every slot start of every site holding bookings, for every day of the range.
SELECT s.site_id, CAST(d.day AS DATE) AS booking_date, CAST(t.slot AS INTEGER) AS slot_min
FROM (SELECT DISTINCT site_id FROM bookings WHERE site_id IS NOT NULL) s
CROSS JOIN (SELECT unnest(generate_series(DATE '2024-01-02', DATE '2025-07-31', INTERVAL 1 DAY)) AS day) d
CROSS JOIN (SELECT unnest(generate_series(540, 1170, 30)) AS slot) t
