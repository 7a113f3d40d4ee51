WITH kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value)
),
earlier AS (
    FROM kept
    WHERE sent_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
    QUALIFY row_number() OVER (
        PARTITION BY provider, country, year, measure ORDER BY version DESC, obs_id DESC
    ) = 1
),
today AS (
    FROM kept
    QUALIFY row_number() OVER (
        PARTITION BY provider, country, year, measure ORDER BY version DESC, obs_id DESC
    ) = 1
)
SELECT provider, country, year, measure,
    earlier.version AS version_then, earlier.value AS value_then,
    today.version AS version_now, today.value AS value_now
FROM earlier JOIN today USING (provider, country, year, measure)
