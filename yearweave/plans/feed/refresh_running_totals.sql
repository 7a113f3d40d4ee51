WITH kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value) AND measure = 'co2'
),
newest AS (
    SELECT country, year, value
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY version DESC, obs_id DESC) = 1
),
merged AS (
    SELECT country, year, coalesce(value, if(isnan(co2), NULL, co2)) AS co2
    FROM panel FULL JOIN newest USING (country, year)
)
SELECT m.country, m.year, m.co2, m.co2 - p.co2 AS co2_growth_abs,
    if(m.co2 IS NULL, NULL, sum(m.co2) OVER (PARTITION BY m.country ORDER BY m.year))
        AS cumulative_co2
FROM merged m LEFT JOIN merged p ON p.country = m.country AND p.year = m.year - 1
