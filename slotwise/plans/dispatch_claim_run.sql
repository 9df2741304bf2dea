-- One dispatcher run as of 2025-07-01 00:00 UTC: recover stale claims, claim 50 due jobs per site, resolve targets.
WITH admins AS (
  SELECT site_id, list_sort(list('cliente_' || regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'))
      FILTER (WHERE length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 8)) AS ids
  FROM customers WHERE is_admin GROUP BY site_id
),
rec AS (
  SELECT * REPLACE (CASE WHEN status = 'processing' AND claimed_at < TIMESTAMPTZ '2025-06-30 23:50:00+00' AND attempts < 5
                         THEN 'pending' ELSE status END AS status)
  FROM notification_jobs
),
claimed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY scheduled_for, job_id) AS pos FROM rec
                 WHERE status = 'pending' AND scheduled_for <= TIMESTAMPTZ '2025-07-01 00:00:00+00' AND attempts < 5)
  WHERE pos <= 50
)
SELECT j.job_id, j.site_id, j.kind, j.scheduled_for, j.attempts, CASE WHEN j.recipient_type = 'all' THEN 'segment'
            WHEN j.recipient_type = 'admin' THEN CASE WHEN coalesce(len(a.ids), 0) > 0 THEN 'aliases' ELSE 'no_admin' END
            WHEN j.recipient_type = 'customer' THEN CASE WHEN coalesce(j.recipient_external_id, '') <> '' THEN 'aliases' ELSE 'missing_recipient' END
       END AS resolution, CASE WHEN j.recipient_type = 'admin' AND coalesce(len(a.ids), 0) > 0 THEN a.ids
            WHEN j.recipient_type = 'customer' AND coalesce(j.recipient_external_id, '') <> '' THEN [j.recipient_external_id]
            ELSE CAST([] AS VARCHAR[]) END AS external_ids
FROM claimed j LEFT JOIN admins a ON a.site_id = j.site_id
