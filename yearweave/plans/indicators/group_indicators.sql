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
),
members AS (
    SELECT DISTINCT group_name, country
    FROM memberships JOIN country_groups USING (group_name)
    WHERE base_group IS NULL AND country IN (SELECT country FROM entities WHERE kind = 'leaf')
),
totals AS (
    SELECT group_name, year, count(*) AS members,
        sum(COLUMNS(clean.* EXCLUDE (country, year, iso_code)))
    FROM clean JOIN members USING (country)
    GROUP BY group_name, year
)
SELECT x.group_name, x.year, x.co2, x.population::BIGINT AS population,
    x.co2 * 1e6 / nullif(x.population, 0) AS co2_per_capita,
    100 * (x.co2 - p.co2) / nullif(p.co2, 0) AS co2_growth_prct,
    if(x.co2 IS NULL, NULL, sum(x.co2) OVER (PARTITION BY x.group_name ORDER BY x.year))
        AS cumulative_co2,
    100 * x.co2 / nullif(world.co2, 0) AS share_global_co2
FROM totals x
LEFT JOIN totals p ON p.group_name = x.group_name AND p.year = x.year - 1
LEFT JOIN world ON world.year = x.year
