-- Slot starts hidden by each block: start, start+30, ... up to end-30.
SELECT DISTINCT site_id, block_date, CAST(slot AS INTEGER) AS slot_min
FROM (SELECT site_id, block_date, unnest(generate_series(start_min, end_min - 30, 30)) AS slot
      FROM time_blocks WHERE end_min - start_min >= 30)
