-- Sites without an admin reachable by push.
WITH s AS (
  SELECT site_id, count(*) FILTER (WHERE is_admin) AS admins,
         count(*) FILTER (WHERE is_admin AND length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 8) AS reachable
  FROM customers GROUP BY site_id
)
SELECT s.site_id, s.admins,
       (SELECT count(*) FROM notification_jobs j WHERE j.site_id = s.site_id AND j.recipient_type = 'admin'
          AND j.status IN ('pending', 'processing')) AS admin_jobs_waiting
FROM s WHERE s.reachable = 0
