WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
),
members AS (
    SELECT DISTINCT group_name, country
    FROM memberships JOIN country_groups USING (group_name)
    WHERE base_group IS NULL AND country IN (SELECT country FROM entities WHERE kind = 'leaf')
),
people AS (SELECT DISTINCT country, year, population FROM denominators WHERE population > 0),
totals AS (
    SELECT DISTINCT group_name, year, indicator
    FROM long JOIN members USING (country)
    WHERE indicator NOT IN ('population', 'gdp')
)
SELECT group_name, year, indicator AS measure, count(*) AS members, count(value) AS reporters,
    if(
        count(population) = count(*),
        100 * sum(population) FILTER (value IS NOT NULL) / sum(population),
        NULL
    ) AS people_covered_prct
FROM totals JOIN members USING (group_name)
    LEFT JOIN long USING (country, year, indicator)
    LEFT JOIN people USING (country, year)
GROUP BY group_name, year, indicator
