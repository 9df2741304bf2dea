-- Sorted push ids of reachable admins per site with an admin.
SELECT site_id,
       coalesce(list_sort(list('cliente_' || regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g'))
         FILTER (WHERE length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) >= 8)), CAST([] AS VARCHAR[])) AS external_ids
FROM customers WHERE is_admin GROUP BY site_id
