-- Provider payload of every deliverable processing job.
WITH admins AS (
  SELECT site_id, list_sort(list('cliente_' || regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'))
      FILTER (WHERE length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 8)) AS ids
  FROM customers WHERE is_admin GROUP BY site_id
),
r AS (
  SELECT j.*, CASE WHEN j.recipient_type = 'all' THEN 'segment'
            WHEN j.recipient_type = 'admin' THEN CASE WHEN coalesce(len(a.ids), 0) > 0 THEN 'aliases' ELSE 'no_admin' END
            WHEN j.recipient_type = 'customer' THEN CASE WHEN coalesce(j.recipient_external_id, '') <> '' THEN 'aliases' ELSE 'missing_recipient' END
       END AS resolution, CASE WHEN j.recipient_type = 'admin' AND coalesce(len(a.ids), 0) > 0 THEN a.ids
            WHEN j.recipient_type = 'customer' AND coalesce(j.recipient_external_id, '') <> '' THEN [j.recipient_external_id]
            ELSE CAST([] AS VARCHAR[]) END AS external_ids
  FROM notification_jobs j LEFT JOIN admins a ON a.site_id = j.site_id WHERE j.status = 'processing'
)
SELECT job_id, dedupe_key AS idempotency_key,
  CAST(CASE WHEN resolution = 'segment' THEN
    json_object('app_id', 'slotwise-push', 'target_channel', 'push', 'url', 'https://booking.example/',
                'headings', json_object('it', title, 'en', title), 'contents', json_object('it', message, 'en', message),
                'data', json_object('booking_id', booking_id, 'kind', kind), 'included_segments', ['Subscribed Users'])
  ELSE
    json_object('app_id', 'slotwise-push', 'target_channel', 'push', 'url', 'https://booking.example/',
                'headings', json_object('it', title, 'en', title), 'contents', json_object('it', message, 'en', message),
                'data', json_object('booking_id', booking_id, 'kind', kind), 'include_aliases', json_object('external_id', external_ids))
  END AS VARCHAR) AS payload
FROM r WHERE resolution IN ('segment', 'aliases')
