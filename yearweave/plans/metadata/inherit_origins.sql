WITH cited AS (
    SELECT l.column_id, operand, unnest(origins) AS origin, generate_subscripts(origins, 1) AS place
    FROM lineage l JOIN column_meta m ON m.column_id = l.input_id
),
inherited AS (
    SELECT column_id, list(origin ORDER BY first_seen) AS origins
    FROM (SELECT column_id, origin, min([operand, place]) AS first_seen FROM cited GROUP BY ALL)
    WHERE origin IS NOT NULL
    GROUP BY column_id
)
SELECT column_id, dataset, column_name, coalesce(inherited.origins, []) AS origins
FROM column_meta LEFT JOIN inherited USING (column_id)
WHERE column_id IN (SELECT column_id FROM lineage)
