WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
),
entry AS (
    SELECT path
    FROM catalog_index
    WHERE channel = 'external' AND namespace = 'emissions' AND dataset = 'panel'
        AND (tier = 'remote' OR (tier = 'local' AND version = 'latest'))
    ORDER BY tier, version DESC NULLS LAST, path
    LIMIT 1
),
described AS (SELECT column_name FROM column_meta WHERE dataset = 'panel'),
artifacts (artifact, records, filled_cells) AS (
    SELECT unnest(['data_csv', 'sheet_data']), count(*), (SELECT count(*) FROM long) FROM panel
    UNION ALL
    SELECT 'data_json', count(DISTINCT country), (SELECT count(*) FROM long) FROM panel
    UNION ALL
    SELECT unnest(['codebook_csv', 'sheet_metadata']), count(*), NULL FROM described
)
SELECT artifact, path AS source_path, records, filled_cells
FROM artifacts, entry
WHERE (SELECT list_sort(list(column_name)) FROM described)
    = (SELECT list_sort(list(column_name)) FROM (DESCRIBE panel))
