SELECT column_id, dataset, column_name,
    regexp_matches(column_name, '[\p{Z}\t-\r\x{85}]') AS has_whitespace,
    column_name <> lower(column_name) AS has_upper
FROM column_meta
WHERE has_whitespace OR has_upper
