WITH places AS (
    SELECT year, population, co2 * 1e6 / population AS x,
        sum(population) OVER (PARTITION BY year ORDER BY co2 * 1e6 / population) AS so_far,
        sum(population) OVER (PARTITION BY year) AS everyone
    FROM panel
    WHERE population > 0 AND isfinite(co2) AND co2 >= 0
        AND country IN (SELECT country FROM entities WHERE kind = 'leaf')
),
pairs AS (
    SELECT year, sum(abs(a.x - b.x) * a.population * b.population) AS differences
    FROM places a JOIN places b USING (year)
    GROUP BY year
)
SELECT year, count(*) AS countries, sum(population)::BIGINT AS people,
    sum(x * population) / people AS mean_per_capita,
    min(x) FILTER (so_far * 100 >= everyone * 10) AS p10,
    min(x) FILTER (so_far * 100 >= everyone * 50) AS p50,
    min(x) FILTER (so_far * 100 >= everyone * 90) AS p90,
    any_value(differences) / (2 * nullif(mean_per_capita, 0) * people * people) AS gini
FROM places JOIN pairs USING (year)
GROUP BY year
HAVING countries >= 2
