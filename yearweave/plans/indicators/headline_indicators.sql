WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
world AS (
    SELECT year, sum(co2) AS co2
    FROM clean
    WHERE country IN (SELECT country FROM entities WHERE kind = 'leaf')
    GROUP BY year
)
SELECT x.country, x.year, x.co2,
    x.co2 * 1e6 / nullif(x.population, 0) AS co2_per_capita,
    x.co2 - p.co2 AS co2_growth_abs,
    100 * (x.co2 - p.co2) / nullif(p.co2, 0) AS co2_growth_prct,
    if(x.co2 IS NULL, NULL, sum(x.co2) OVER (PARTITION BY x.country ORDER BY x.year))
        AS cumulative_co2,
    100 * x.co2 / nullif(world.co2, 0) AS share_global_co2
FROM clean x
LEFT JOIN clean p ON p.country = x.country AND p.year = x.year - 1
LEFT JOIN world ON world.year = x.year
