WITH RECURSIVE citing AS (
    SELECT DISTINCT origin.producer, column_id
    FROM (SELECT column_id, unnest(origins) AS origin FROM column_meta)
    WHERE origin.producer IS NOT NULL
),
affected AS (
    FROM citing
    UNION
    SELECT producer, l.column_id FROM affected a JOIN lineage l ON l.input_id = a.column_id
)
SELECT producer,
    (SELECT count(*) FROM citing WHERE citing.producer = affected.producer) AS direct_columns,
    count(*) AS affected_columns, count(DISTINCT dataset) AS affected_datasets
FROM affected JOIN column_meta USING (column_id)
GROUP BY producer
