WITH emitters AS (
    FROM panel
    WHERE NOT isnan(co2) AND country IN (SELECT country FROM entities WHERE kind = 'leaf')
),
metrics (metric, year, country, value) AS (
    SELECT 'co2', year, country, co2 FROM emitters
    UNION ALL
    SELECT 'co2_per_capita', year, country, co2 * 1e6 / population FROM emitters WHERE population > 0
    UNION ALL
    SELECT 'cumulative_co2', year, country, sum(co2) OVER (PARTITION BY country ORDER BY year)
    FROM emitters
)
SELECT metric, year,
    row_number() OVER (PARTITION BY metric, year ORDER BY value DESC, country)::INT AS place,
    country, value
FROM metrics
QUALIFY place <= 10
