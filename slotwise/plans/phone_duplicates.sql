-- Customers of one site sharing a usable cleaned phone.
SELECT site_id, regexp_replace(phone, '[^0-9]', '', 'g') AS phone_digits, count(*) AS customers,
       list_sort(list(customer_id)) AS customer_ids,
       count(*) FILTER (WHERE has_pin) AS with_pin, count(*) FILTER (WHERE is_admin) AS admins
FROM customers
WHERE phone IS NOT NULL AND NOT starts_with(phone, 'MANUAL-') AND length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 8
GROUP BY ALL HAVING count(*) >= 2
