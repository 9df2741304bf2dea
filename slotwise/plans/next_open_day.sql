-- Default date offered per request: local day, moved past Sunday and Monday.
WITH r AS (SELECT DISTINCT request_id, CAST(timezone('Europe/Rome', requested_at) AS DATE) AS local_date FROM requests)
SELECT request_id, local_date,
       CAST(CASE isodow(local_date) WHEN 7 THEN local_date + 2 WHEN 1 THEN local_date + 1 ELSE local_date END AS DATE) AS default_date
FROM r
