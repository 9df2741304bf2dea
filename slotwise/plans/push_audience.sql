-- Push external id and role of every customer.
SELECT customer_id, site_id,
       CASE WHEN phone IS NULL OR starts_with(phone, 'MANUAL-')
              OR length(regexp_replace(phone, '[^0-9]', '', 'g')) < 8 THEN NULL
            ELSE 'cliente_' || regexp_replace(phone, '[^0-9]', '', 'g') END AS external_id,
       CASE WHEN is_admin THEN 'admin' ELSE 'customer' END AS role
FROM customers
