WITH kept AS (
    SELECT DISTINCT o.*,
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value) AND measure = 'primary_energy_consumption'
),
newest AS (
    FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY provider, country, year, measure ORDER BY version DESC, obs_id DESC
    ) = 1
)
SELECT country, year, coalesce(p.value, f.value) AS primary_energy_consumption,
    coalesce(p.provider, f.provider) AS provider, f.value / nullif(p.value, 0) AS fallback_ratio
FROM (FROM newest WHERE provider = 'power_almanac') p
FULL JOIN (FROM newest WHERE provider = 'fuel_bureau') f USING (country, year)
