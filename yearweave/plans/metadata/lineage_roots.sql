WITH RECURSIVE reached (column_id, root_id, distance) USING KEY (column_id, root_id) AS (
    SELECT DISTINCT column_id, input_id, 1
    FROM lineage
    WHERE input_id NOT IN (SELECT column_id FROM lineage)
    UNION ALL
    SELECT DISTINCT l.column_id, r.root_id, r.distance + 1
    FROM reached r
    JOIN lineage l ON l.input_id = r.column_id
    ANTI JOIN recurring.reached known ON known.column_id = l.column_id AND known.root_id = r.root_id
)
SELECT reached.*, dataset AS root_dataset, column_name AS root_column
FROM reached LEFT JOIN column_meta ON column_meta.column_id = root_id
