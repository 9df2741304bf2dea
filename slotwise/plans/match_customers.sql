-- Staff phones resolved to the smallest matching customer of their site.
WITH g AS (SELECT DISTINCT site_id, phone, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM admin_grants),
m AS (
  SELECT g.site_id, g.phone, g.digits,
         (SELECT min(c.customer_id) FROM customers c WHERE c.site_id = g.site_id AND c.phone = g.digits) AS cid
  FROM g
)
SELECT m.site_id, m.phone, m.digits,
       CASE WHEN length(m.digits) NOT BETWEEN 8 AND 15 THEN 'bad_phone' WHEN m.cid IS NOT NULL THEN 'matched' ELSE 'not_found' END AS status,
       CASE WHEN length(m.digits) BETWEEN 8 AND 15 THEN m.cid END AS customer_id,
       CASE WHEN length(m.digits) BETWEEN 8 AND 15 THEN c.has_pin END AS has_pin,
       CASE WHEN length(m.digits) BETWEEN 8 AND 15 THEN c.is_admin END AS is_admin
FROM m LEFT JOIN customers c ON c.customer_id = m.cid
