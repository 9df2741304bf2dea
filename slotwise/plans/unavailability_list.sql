-- Closures and blocks of each site in one ordered list.
WITH items AS (
  SELECT site_id, 'closure' AS item_type, closure_id AS item_id, start_date, end_date,
         CAST(NULL AS INTEGER) AS start_min, CAST(NULL AS INTEGER) AS end_min, reason FROM closures
  UNION ALL
  SELECT site_id, 'block', block_id, block_date, block_date, start_min, end_min, reason FROM time_blocks
)
SELECT site_id,
       CAST(row_number() OVER (PARTITION BY site_id ORDER BY start_date, start_min NULLS FIRST, item_type, item_id) AS INTEGER) AS position,
       item_type, item_id, start_date, end_date, start_min, end_min, reason
FROM items
