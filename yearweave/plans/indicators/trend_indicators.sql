WITH clean AS (
    SELECT country, year, population, if(isnan(co2), NULL, co2) AS co2, if(isnan(gdp), NULL, gdp) AS gdp
    FROM panel
),
world AS (
    SELECT year, sum(co2) AS co2, sum(population::DOUBLE) AS population
    FROM clean
    WHERE country IN (SELECT country FROM entities WHERE kind = 'leaf')
    GROUP BY year
),
base AS (
    SELECT x.country, x.year, x.population,
        x.co2 * 1e6 / nullif(x.population, 0) AS per_capita,
        x.co2 * 1e9 / nullif(x.gdp, 0) AS per_gdp,
        (x.co2 - p.co2) * 100 / nullif(p.co2, 0) AS growth,
        if(x.co2 IS NULL, NULL, sum(x.co2) OVER (PARTITION BY x.country ORDER BY x.year)) AS to_date,
        x.co2 * 100 / nullif(w.co2, 0) AS share,
        per_capita * 100 / nullif(w.co2 * 1e6 / nullif(w.population, 0), 0) AS vs_world
    FROM clean x
    LEFT JOIN clean p ON p.country = x.country AND p.year = x.year - 1
    LEFT JOIN world w ON w.year = x.year
)
SELECT x.country, x.year,
    x.growth - p.growth AS co2_growth_acceleration,
    (x.per_capita - p.per_capita) * 100 / nullif(p.per_capita, 0) AS co2_per_capita_growth_prct,
    x.vs_world AS co2_per_capita_vs_world,
    (x.per_gdp - p.per_gdp) * 100 / nullif(p.per_gdp, 0) AS co2_per_gdp_growth_prct,
    x.to_date * 1e6 / nullif(x.population, 0) AS cumulative_co2_per_capita,
    x.share - p.share AS share_global_co2_change
FROM base x
LEFT JOIN base p ON p.country = x.country AND p.year = x.year - 1
