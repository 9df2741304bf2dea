-- Jobs whose booking no longer exists.
SELECT job_id, site_id, booking_id, kind FROM notification_jobs j
WHERE booking_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM bookings b WHERE b.booking_id = j.booking_id)
