WITH kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value)
),
standing AS (
    FROM kept
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY provider, country, year, measure, version)
),
compared AS (
    SELECT *, lag(value) OVER cell AS p, abs(value - p) > 0.001 * abs(p) AS revised
    FROM standing
    WINDOW cell AS (PARTITION BY provider, country, year, measure ORDER BY version)
)
SELECT provider, version, measure, count(*) AS cells,
    count(*) FILTER (p IS NULL) AS new_cells,
    count(*) FILTER (revised) AS revised_cells,
    count(DISTINCT country) FILTER (revised) AS revised_countries,
    min(year) FILTER (revised) AS earliest_revised_year,
    avg(abs(value - p)) FILTER (revised) AS mean_revision
FROM compared
GROUP BY ALL
