-- Month-grid calendar rows over the months holding bookings, as of 2025-07-01 00:00 UTC.
WITH span AS (SELECT date_trunc('month', min(booking_date)) AS lo, last_day(max(booking_date)) AS hi FROM bookings),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
t AS (SELECT CAST(timezone('Europe/Rome', TIMESTAMPTZ '2025-07-01 00:00:00+00') AS DATE) AS today)
SELECT day, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST((day(day) - 1 + isodow(CAST(date_trunc('month', day) AS DATE)) - 1) // 7 AS INTEGER) AS week_row,
       CAST(isodow(day) - 1 AS INTEGER) AS weekday_col,
       day = t.today AS is_today, day < t.today AS is_past,
       isodow(day) IN (1, 7) AS closed_weekday,
       NOT (isodow(day) IN (1, 7)) AND NOT (day < t.today) AS selectable
FROM days, t
