WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
),
summed AS (
    SELECT year, indicator, count(*) AS reporters, sum(value) AS total
    FROM long
    WHERE country IN (SELECT country FROM entities WHERE kind = 'leaf')
    GROUP BY ALL
)
SELECT year, indicator AS measure, coalesce(reporters, 0) AS reporters, total,
    value AS reported, value / nullif(total, 0) AS reported_ratio
FROM summed FULL JOIN (FROM long WHERE country = 'World') USING (year, indicator)
WHERE indicator NOT IN ('population', 'gdp')
