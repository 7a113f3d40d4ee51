WITH kept AS (
    SELECT DISTINCT o.*,
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value)
),
standing AS (
    FROM kept
    QUALIFY obs_id = max(obs_id) OVER (PARTITION BY provider, country, year, measure, version)
),
marked AS (
    SELECT *, coalesce(value <> lag(value) OVER cell OR unit <> lag(unit) OVER cell, true) AS is_new
    FROM standing
    WINDOW cell AS (PARTITION BY provider, country, year, measure ORDER BY version)
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER cell AS run
    FROM marked
    WINDOW cell AS (PARTITION BY provider, country, year, measure ORDER BY version)
)
SELECT provider, country, year, measure, min(version) AS valid_from,
    lead(min(version)) OVER (PARTITION BY provider, country, year, measure ORDER BY run) AS valid_to,
    value, unit, count(*)::INT AS editions
FROM numbered
GROUP BY provider, country, year, measure, run, value, unit
