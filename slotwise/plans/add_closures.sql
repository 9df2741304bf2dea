-- New closure rows from admin closure requests.
WITH ingested_raw AS (
  SELECT DISTINCT ON (request_id) request_id, site_id, kind, requested_at, received_at, body,
    CASE WHEN json_valid(body) AND json_type(CAST(body AS JSON)) = 'OBJECT' THEN CAST(body AS JSON) END AS j
  FROM requests ORDER BY request_id
),
ingested_fields AS (
  SELECT request_id, site_id, kind, requested_at, received_at, j IS NOT NULL AS is_obj,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.access_token') ELSE json_type(j, '$.p_access_token') END AS t_access_token,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.access_token' ELSE j ->> '$.p_access_token' END AS s_access_token,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.first_name') ELSE json_type(j, '$.p_first_name') END AS t_first_name,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.first_name' ELSE j ->> '$.p_first_name' END AS s_first_name,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.last_name') ELSE json_type(j, '$.p_last_name') END AS t_last_name,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.last_name' ELSE j ->> '$.p_last_name' END AS s_last_name,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.phone') ELSE json_type(j, '$.p_phone') END AS t_phone,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.phone' ELSE j ->> '$.p_phone' END AS s_phone,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.pin') ELSE json_type(j, '$.p_pin') END AS t_pin,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.pin' ELSE j ->> '$.p_pin' END AS s_pin,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.pin_confirm') ELSE json_type(j, '$.p_pin_confirm') END AS t_pin_confirm,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.pin_confirm' ELSE j ->> '$.p_pin_confirm' END AS s_pin_confirm,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.service') ELSE json_type(j, '$.p_service') END AS t_service,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.service' ELSE j ->> '$.p_service' END AS s_service,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.booking_date') ELSE json_type(j, '$.p_booking_date') END AS t_booking_date,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.booking_date' ELSE j ->> '$.p_booking_date' END AS s_booking_date,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.booking_time') ELSE json_type(j, '$.p_booking_time') END AS t_booking_time,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.booking_time' ELSE j ->> '$.p_booking_time' END AS s_booking_time,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.notes') ELSE json_type(j, '$.p_notes') END AS t_notes,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.notes' ELSE j ->> '$.p_notes' END AS s_notes,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.booking_id') ELSE json_type(j, '$.p_booking_id') END AS t_booking_id,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.booking_id' ELSE j ->> '$.p_booking_id' END AS s_booking_id,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.new_time') ELSE json_type(j, '$.p_new_time') END AS t_new_time,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.new_time' ELSE j ->> '$.p_new_time' END AS s_new_time,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.start_date') ELSE json_type(j, '$.p_start_date') END AS t_start_date,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.start_date' ELSE j ->> '$.p_start_date' END AS s_start_date,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.end_date') ELSE json_type(j, '$.p_end_date') END AS t_end_date,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.end_date' ELSE j ->> '$.p_end_date' END AS s_end_date,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.block_date') ELSE json_type(j, '$.p_block_date') END AS t_block_date,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.block_date' ELSE j ->> '$.p_block_date' END AS s_block_date,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.start_time') ELSE json_type(j, '$.p_start_time') END AS t_start_time,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.start_time' ELSE j ->> '$.p_start_time' END AS s_start_time,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.end_time') ELSE json_type(j, '$.p_end_time') END AS t_end_time,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.end_time' ELSE j ->> '$.p_end_time' END AS s_end_time,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.reason') ELSE json_type(j, '$.p_reason') END AS t_reason,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.reason' ELSE j ->> '$.p_reason' END AS s_reason,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.item_type') ELSE json_type(j, '$.p_item_type') END AS t_item_type,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.item_type' ELSE j ->> '$.p_item_type' END AS s_item_type,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.item_id') ELSE json_type(j, '$.p_item_id') END AS t_item_id,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.item_id' ELSE j ->> '$.p_item_id' END AS s_item_id,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.title') ELSE json_type(j, '$.p_title') END AS t_title,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.title' ELSE j ->> '$.p_title' END AS s_title,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.message') ELSE json_type(j, '$.p_message') END AS t_message,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.message' ELSE j ->> '$.p_message' END AS s_message,
    CASE WHEN kind = 'broadcast' THEN json_type(j, '$.url') ELSE json_type(j, '$.p_url') END AS t_url,
    CASE WHEN kind = 'broadcast' THEN j ->> '$.url' ELSE j ->> '$.p_url' END AS s_url
  FROM ingested_raw
),
ingested_values AS (
  SELECT *,
    CASE WHEN t_access_token = 'VARCHAR' THEN s_access_token END AS v_access_token,
    CASE WHEN t_first_name = 'VARCHAR' THEN s_first_name END AS v_first_name,
    CASE WHEN t_last_name = 'VARCHAR' THEN s_last_name END AS v_last_name,
    CASE WHEN t_phone = 'VARCHAR' THEN s_phone END AS v_phone,
    CASE WHEN t_pin = 'VARCHAR' THEN s_pin END AS v_pin,
    CASE WHEN t_pin_confirm = 'VARCHAR' THEN s_pin_confirm END AS v_pin_confirm,
    split_part(CASE WHEN t_service = 'VARCHAR' THEN s_service END, '|', 1) AS v_service,
    CASE WHEN regexp_full_match(CASE WHEN t_booking_date = 'VARCHAR' THEN s_booking_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(CASE WHEN t_booking_date = 'VARCHAR' THEN s_booking_date END, '%Y-%m-%d') AS DATE) END AS v_booking_date,
    CASE WHEN regexp_full_match(CASE WHEN t_booking_time = 'VARCHAR' THEN s_booking_time END, '([0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})') AND TRY_CAST(split_part(CASE WHEN t_booking_time = 'VARCHAR' THEN s_booking_time END, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(CASE WHEN t_booking_time = 'VARCHAR' THEN s_booking_time END, ':', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(split_part(CASE WHEN t_booking_time = 'VARCHAR' THEN s_booking_time END, ':', 3), '') AS INTEGER), 0) = 0 THEN TRY_CAST(split_part(CASE WHEN t_booking_time = 'VARCHAR' THEN s_booking_time END, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(CASE WHEN t_booking_time = 'VARCHAR' THEN s_booking_time END, ':', 2) AS INTEGER) END AS v_booking_time_min,
    CASE WHEN t_notes = 'VARCHAR' THEN s_notes END AS v_notes,
    CASE WHEN t_booking_id = 'VARCHAR' THEN s_booking_id END AS v_booking_id,
    CASE WHEN regexp_full_match(CASE WHEN t_new_time = 'VARCHAR' THEN s_new_time END, '([0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})') AND TRY_CAST(split_part(CASE WHEN t_new_time = 'VARCHAR' THEN s_new_time END, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(CASE WHEN t_new_time = 'VARCHAR' THEN s_new_time END, ':', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(split_part(CASE WHEN t_new_time = 'VARCHAR' THEN s_new_time END, ':', 3), '') AS INTEGER), 0) = 0 THEN TRY_CAST(split_part(CASE WHEN t_new_time = 'VARCHAR' THEN s_new_time END, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(CASE WHEN t_new_time = 'VARCHAR' THEN s_new_time END, ':', 2) AS INTEGER) END AS v_new_time_min,
    CASE WHEN regexp_full_match(CASE WHEN t_start_date = 'VARCHAR' THEN s_start_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(CASE WHEN t_start_date = 'VARCHAR' THEN s_start_date END, '%Y-%m-%d') AS DATE) END AS v_start_date,
    CASE WHEN regexp_full_match(CASE WHEN t_end_date = 'VARCHAR' THEN s_end_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(CASE WHEN t_end_date = 'VARCHAR' THEN s_end_date END, '%Y-%m-%d') AS DATE) END AS v_end_date,
    CASE WHEN regexp_full_match(CASE WHEN t_block_date = 'VARCHAR' THEN s_block_date END, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(CASE WHEN t_block_date = 'VARCHAR' THEN s_block_date END, '%Y-%m-%d') AS DATE) END AS v_block_date,
    CASE WHEN regexp_full_match(CASE WHEN t_start_time = 'VARCHAR' THEN s_start_time END, '([0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})') AND TRY_CAST(split_part(CASE WHEN t_start_time = 'VARCHAR' THEN s_start_time END, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(CASE WHEN t_start_time = 'VARCHAR' THEN s_start_time END, ':', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(split_part(CASE WHEN t_start_time = 'VARCHAR' THEN s_start_time END, ':', 3), '') AS INTEGER), 0) = 0 THEN TRY_CAST(split_part(CASE WHEN t_start_time = 'VARCHAR' THEN s_start_time END, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(CASE WHEN t_start_time = 'VARCHAR' THEN s_start_time END, ':', 2) AS INTEGER) END AS v_start_time_min,
    CASE WHEN regexp_full_match(CASE WHEN t_end_time = 'VARCHAR' THEN s_end_time END, '([0-9]:[0-9]{2}|[0-9]{2}:[0-9]{2}|[0-9]{2}:[0-9]{2}:[0-9]{2})') AND TRY_CAST(split_part(CASE WHEN t_end_time = 'VARCHAR' THEN s_end_time END, ':', 1) AS INTEGER) < 24 AND TRY_CAST(split_part(CASE WHEN t_end_time = 'VARCHAR' THEN s_end_time END, ':', 2) AS INTEGER) < 60 AND coalesce(TRY_CAST(nullif(split_part(CASE WHEN t_end_time = 'VARCHAR' THEN s_end_time END, ':', 3), '') AS INTEGER), 0) = 0 THEN TRY_CAST(split_part(CASE WHEN t_end_time = 'VARCHAR' THEN s_end_time END, ':', 1) AS INTEGER) * 60 + TRY_CAST(split_part(CASE WHEN t_end_time = 'VARCHAR' THEN s_end_time END, ':', 2) AS INTEGER) END AS v_end_time_min,
    CASE WHEN t_reason = 'VARCHAR' THEN s_reason END AS v_reason,
    CASE WHEN t_item_type = 'VARCHAR' THEN s_item_type END AS v_item_type,
    CASE WHEN t_item_id = 'VARCHAR' THEN s_item_id END AS v_item_id,
    CASE WHEN t_title = 'VARCHAR' THEN s_title END AS v_title,
    CASE WHEN t_message = 'VARCHAR' THEN s_message END AS v_message,
    CASE WHEN t_url = 'VARCHAR' THEN s_url END AS v_url
  FROM ingested_fields
),
ingested AS (
  SELECT request_id, site_id, kind, requested_at, received_at,
  CASE WHEN is_obj THEN 'ok' ELSE 'malformed' END AS parse_status,
  CASE WHEN is_obj THEN v_access_token END AS access_token,
  CASE WHEN is_obj THEN v_first_name END AS first_name,
  CASE WHEN is_obj THEN v_last_name END AS last_name,
  CASE WHEN is_obj THEN v_phone END AS phone,
  CASE WHEN is_obj THEN v_pin END AS pin,
  CASE WHEN is_obj THEN v_pin_confirm END AS pin_confirm,
  CASE WHEN is_obj THEN v_service END AS service,
  CASE WHEN is_obj THEN v_booking_date END AS booking_date,
  CASE WHEN is_obj THEN v_booking_time_min END AS booking_time_min,
  CASE WHEN is_obj THEN v_notes END AS notes,
  CASE WHEN is_obj THEN v_booking_id END AS booking_id,
  CASE WHEN is_obj THEN v_new_time_min END AS new_time_min,
  CASE WHEN is_obj THEN v_start_date END AS start_date,
  CASE WHEN is_obj THEN v_end_date END AS end_date,
  CASE WHEN is_obj THEN v_block_date END AS block_date,
  CASE WHEN is_obj THEN v_start_time_min END AS start_time_min,
  CASE WHEN is_obj THEN v_end_time_min END AS end_time_min,
  CASE WHEN is_obj THEN v_reason END AS reason,
  CASE WHEN is_obj THEN v_item_type END AS item_type,
  CASE WHEN is_obj THEN v_item_id END AS item_id,
  CASE WHEN is_obj THEN v_title END AS title,
  CASE WHEN is_obj THEN v_message END AS message,
  CASE WHEN is_obj THEN v_url END AS url,
  CASE WHEN is_obj THEN list_sort(list_filter([
      CASE WHEN t_access_token IS NOT NULL AND t_access_token <> 'NULL' AND (t_access_token <> 'VARCHAR' OR v_access_token IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'access_token' ELSE 'p_access_token' END END,
      CASE WHEN t_first_name IS NOT NULL AND t_first_name <> 'NULL' AND (t_first_name <> 'VARCHAR' OR v_first_name IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'first_name' ELSE 'p_first_name' END END,
      CASE WHEN t_last_name IS NOT NULL AND t_last_name <> 'NULL' AND (t_last_name <> 'VARCHAR' OR v_last_name IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'last_name' ELSE 'p_last_name' END END,
      CASE WHEN t_phone IS NOT NULL AND t_phone <> 'NULL' AND (t_phone <> 'VARCHAR' OR v_phone IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'phone' ELSE 'p_phone' END END,
      CASE WHEN t_pin IS NOT NULL AND t_pin <> 'NULL' AND (t_pin <> 'VARCHAR' OR v_pin IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'pin' ELSE 'p_pin' END END,
      CASE WHEN t_pin_confirm IS NOT NULL AND t_pin_confirm <> 'NULL' AND (t_pin_confirm <> 'VARCHAR' OR v_pin_confirm IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'pin_confirm' ELSE 'p_pin_confirm' END END,
      CASE WHEN t_service IS NOT NULL AND t_service <> 'NULL' AND (t_service <> 'VARCHAR' OR v_service IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'service' ELSE 'p_service' END END,
      CASE WHEN t_booking_date IS NOT NULL AND t_booking_date <> 'NULL' AND (t_booking_date <> 'VARCHAR' OR v_booking_date IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'booking_date' ELSE 'p_booking_date' END END,
      CASE WHEN t_booking_time IS NOT NULL AND t_booking_time <> 'NULL' AND (t_booking_time <> 'VARCHAR' OR v_booking_time_min IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'booking_time' ELSE 'p_booking_time' END END,
      CASE WHEN t_notes IS NOT NULL AND t_notes <> 'NULL' AND (t_notes <> 'VARCHAR' OR v_notes IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'notes' ELSE 'p_notes' END END,
      CASE WHEN t_booking_id IS NOT NULL AND t_booking_id <> 'NULL' AND (t_booking_id <> 'VARCHAR' OR v_booking_id IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'booking_id' ELSE 'p_booking_id' END END,
      CASE WHEN t_new_time IS NOT NULL AND t_new_time <> 'NULL' AND (t_new_time <> 'VARCHAR' OR v_new_time_min IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'new_time' ELSE 'p_new_time' END END,
      CASE WHEN t_start_date IS NOT NULL AND t_start_date <> 'NULL' AND (t_start_date <> 'VARCHAR' OR v_start_date IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'start_date' ELSE 'p_start_date' END END,
      CASE WHEN t_end_date IS NOT NULL AND t_end_date <> 'NULL' AND (t_end_date <> 'VARCHAR' OR v_end_date IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'end_date' ELSE 'p_end_date' END END,
      CASE WHEN t_block_date IS NOT NULL AND t_block_date <> 'NULL' AND (t_block_date <> 'VARCHAR' OR v_block_date IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'block_date' ELSE 'p_block_date' END END,
      CASE WHEN t_start_time IS NOT NULL AND t_start_time <> 'NULL' AND (t_start_time <> 'VARCHAR' OR v_start_time_min IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'start_time' ELSE 'p_start_time' END END,
      CASE WHEN t_end_time IS NOT NULL AND t_end_time <> 'NULL' AND (t_end_time <> 'VARCHAR' OR v_end_time_min IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'end_time' ELSE 'p_end_time' END END,
      CASE WHEN t_reason IS NOT NULL AND t_reason <> 'NULL' AND (t_reason <> 'VARCHAR' OR v_reason IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'reason' ELSE 'p_reason' END END,
      CASE WHEN t_item_type IS NOT NULL AND t_item_type <> 'NULL' AND (t_item_type <> 'VARCHAR' OR v_item_type IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'item_type' ELSE 'p_item_type' END END,
      CASE WHEN t_item_id IS NOT NULL AND t_item_id <> 'NULL' AND (t_item_id <> 'VARCHAR' OR v_item_id IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'item_id' ELSE 'p_item_id' END END,
      CASE WHEN t_title IS NOT NULL AND t_title <> 'NULL' AND (t_title <> 'VARCHAR' OR v_title IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'title' ELSE 'p_title' END END,
      CASE WHEN t_message IS NOT NULL AND t_message <> 'NULL' AND (t_message <> 'VARCHAR' OR v_message IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'message' ELSE 'p_message' END END,
      CASE WHEN t_url IS NOT NULL AND t_url <> 'NULL' AND (t_url <> 'VARCHAR' OR v_url IS NULL) THEN CASE WHEN kind = 'broadcast' THEN 'url' ELSE 'p_url' END END
    ], lambda x: x IS NOT NULL)) ELSE CAST([] AS VARCHAR[]) END AS bad_fields
  FROM ingested_values
)
, pre AS (
  SELECT r.*, coalesce(r.end_date, r.start_date) AS end_or_start,
    CASE WHEN r.parse_status = 'malformed' THEN 'malformed'
         WHEN NOT EXISTS (SELECT 1 FROM customers c WHERE c.is_admin AND c.site_id = r.site_id AND c.access_token = r.access_token) THEN 'unauthorized'
         WHEN (r.kind = 'closure' AND r.start_date IS NULL)
           OR (r.kind = 'time_block' AND (r.block_date IS NULL OR r.start_time_min IS NULL OR r.end_time_min IS NULL))
           OR (r.kind = 'removal' AND (r.item_id IS NULL OR r.item_type IS NULL OR r.item_type NOT IN ('closure', 'block'))) THEN 'missing_field'
         WHEN (r.kind = 'closure' AND coalesce(r.end_date, r.start_date) < r.start_date)
           OR (r.kind = 'time_block' AND r.end_time_min <= r.start_time_min) THEN 'bad_range'
    END AS pre,
    CASE WHEN r.kind = 'removal' THEN
      (r.item_type = 'closure' AND EXISTS (SELECT 1 FROM closures c WHERE c.site_id = r.site_id AND c.closure_id = r.item_id))
      OR (r.item_type = 'block' AND EXISTS (SELECT 1 FROM time_blocks t WHERE t.site_id = r.site_id AND t.block_id = r.item_id))
    END AS item_exists
  FROM ingested r WHERE r.kind IN ('closure', 'time_block', 'removal')
),
ranked AS (
  SELECT request_id, row_number() OVER (PARTITION BY site_id, item_type, item_id ORDER BY requested_at, request_id) AS rnk
  FROM pre WHERE kind = 'removal' AND pre IS NULL AND item_exists
),
o AS (
  SELECT p.*, coalesce(p.pre, CASE WHEN p.kind <> 'removal' THEN 'added' WHEN k.rnk = 1 THEN 'removed' ELSE 'not_found' END) AS outcome
  FROM pre p LEFT JOIN ranked k ON k.request_id = p.request_id
)
SELECT request_id, site_id, outcome, CASE WHEN outcome = 'added' THEN start_date END AS start_date,
  CASE WHEN outcome = 'added' THEN end_or_start END AS end_date,
  CASE WHEN outcome = 'added' THEN nullif(trim(reason), '') END AS reason
FROM o WHERE kind = 'closure'
