WITH RECURSIVE upstream (column_id, input_id) AS (
    SELECT column_id, input_id FROM lineage
    UNION
    SELECT u.column_id, l.input_id FROM upstream u JOIN lineage l ON l.column_id = u.input_id
),
stuck AS (
    SELECT column_id
    FROM upstream
    WHERE input_id IN (SELECT column_id FROM upstream WHERE column_id = input_id)
),
paths (column_id, steps) AS (
    SELECT column_id, 1 FROM lineage WHERE column_id NOT IN (FROM stuck)
    UNION
    SELECT l.column_id, steps + 1
    FROM paths p JOIN lineage l ON l.input_id = p.column_id
    WHERE l.column_id NOT IN (FROM stuck)
)
SELECT column_id, dataset, column_name,
    if(column_id IN (FROM stuck), NULL, coalesce(max(steps), 0)) AS stage,
    column_id IN (FROM stuck) AS blocked
FROM column_meta LEFT JOIN paths USING (column_id)
GROUP BY column_id, dataset, column_name
