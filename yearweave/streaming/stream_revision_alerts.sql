WITH kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value)
),
long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
)
SELECT obs_id, provider, country, year, measure, kept.value, long.value AS published
FROM kept JOIN long USING (country, year)
WHERE indicator = measure AND measure NOT IN ('population', 'gdp')
    AND abs(kept.value - long.value) > 0.25 * abs(long.value)
