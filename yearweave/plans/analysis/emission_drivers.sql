WITH usable AS (
    SELECT country, year, co2, population, gdp, primary_energy_consumption AS energy
    FROM panel
    WHERE isfinite(co2) AND co2 > 0 AND population > 0 AND isfinite(gdp) AND gdp > 0
        AND isfinite(energy) AND energy > 0
)
SELECT x.country, x.year, x.co2 / p.co2 AS co2_factor,
    x.population / p.population AS population_factor,
    (x.gdp / x.population) / (p.gdp / p.population) AS income_factor,
    (x.energy / x.gdp) / (p.energy / p.gdp) AS energy_factor,
    (x.co2 / x.energy) / (p.co2 / p.energy) AS carbon_factor
FROM usable x JOIN usable p ON p.country = x.country AND p.year = x.year - 1
