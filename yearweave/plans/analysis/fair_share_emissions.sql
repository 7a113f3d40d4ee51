WITH shares AS (
    SELECT country, year, co2,
        population * sum(co2) OVER world / sum(population) OVER world AS fair_co2
    FROM panel
    WHERE country IN (SELECT country FROM entities WHERE kind = 'leaf')
        AND population > 0 AND co2 >= 0 AND isfinite(co2)
    WINDOW world AS (PARTITION BY year)
)
SELECT country, year, fair_co2,
    sum(co2) OVER to_date AS cumulative_co2,
    sum(fair_co2) OVER to_date AS cumulative_fair_co2,
    cumulative_co2 / nullif(cumulative_fair_co2, 0) AS fair_share_ratio
FROM shares
WINDOW to_date AS (PARTITION BY country ORDER BY year)
