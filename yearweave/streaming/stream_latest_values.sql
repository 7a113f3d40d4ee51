WITH kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value)
),
newest AS (
    FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY provider, country, year, measure ORDER BY version DESC, obs_id DESC
    ) = 1
)
SELECT provider, country, year, measure, version, obs_id, value,
    if(unit = 'MtC', 'MtCO2', unit) AS unit
FROM newest
