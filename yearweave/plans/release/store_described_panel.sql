WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
counts AS (
    FROM (SELECT count(COLUMNS(*)) FROM clean) UNPIVOT (filled_cells FOR column_name IN (COLUMNS(*)))
)
SELECT
    row_number() OVER (
        ORDER BY list_position(['country', 'year', 'iso_code', 'population', 'gdp'], column_name),
            column_name
    )::INT AS position,
    column_name, title, description_short, unit,
    coalesce([origin.producer FOR origin IN origins], []) AS producers,
    filled_cells
FROM counts
LEFT JOIN (FROM column_meta WHERE dataset = 'panel') USING (column_name)
