WITH benchmarks AS (
    SELECT DISTINCT country, year, population::DOUBLE AS people FROM denominators WHERE population > 0
),
filled AS (
    SELECT p.country, p.year, p.co2,
        CASE
            WHEN b.year = p.year THEN b.people
            ELSE b.people + (a.people - b.people) * (p.year - b.year) / (a.year - b.year)
        END AS population,
        CASE WHEN b.year = p.year THEN 'given' WHEN b.year < a.year THEN 'interpolated' ELSE 'none' END
            AS basis
    FROM panel p
    ASOF LEFT JOIN benchmarks b ON b.country = p.country AND b.year <= p.year
    ASOF LEFT JOIN benchmarks a ON a.country = p.country AND a.year >= p.year
)
SELECT country, year, population, basis, if(isnan(co2), NULL, co2) * 1e6 / population AS co2_per_capita
FROM filled
