-- Admin flag after applying configured staff phones; never cleared.
SELECT c.customer_id,
       c.is_admin OR coalesce(g.hit, false) AS is_admin,
       NOT c.is_admin AND coalesce(g.hit, false) AS granted
FROM customers c
LEFT JOIN (SELECT DISTINCT site_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits, true AS hit FROM admin_grants) g
  ON g.site_id = c.site_id AND g.digits = c.phone
