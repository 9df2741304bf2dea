-- Phone digits and title-cased names with validity flags.
SELECT customer_id,
       regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS phone_digits,
       length(regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g')) BETWEEN 8 AND 15 AS phone_ok,
       array_to_string(list_transform(regexp_extract_all(trim(first_name), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1),
         lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS first_clean,
       array_to_string(list_transform(regexp_extract_all(trim(last_name), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1),
         lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') AS last_clean,
       length(trim(coalesce(first_name, ''))) >= 2 AND length(trim(coalesce(last_name, ''))) >= 2 AS names_ok
FROM customers
