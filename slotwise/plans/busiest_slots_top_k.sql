-- Per site, the five weekday-and-slot pairs with most confirmed bookings.
SELECT site_id, CAST(rnk AS INTEGER) AS rank, iso_weekday, slot_min, bookings FROM (
  SELECT site_id, CAST(isodow(booking_date) AS INTEGER) AS iso_weekday, slot_min, count(*) AS bookings,
         row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, isodow(booking_date), slot_min) AS rnk
  FROM bookings WHERE status = 'confirmed'
  GROUP BY site_id, isodow(booking_date), slot_min
) WHERE rnk <= 5
