WITH usable AS (
    SELECT country, year, gdp, co2,
        if(isfinite(consumption_co2) AND consumption_co2 > 0, consumption_co2, NULL) AS consumption
    FROM panel
    WHERE isfinite(gdp) AND gdp > 0 AND isfinite(co2) AND co2 > 0
)
SELECT x.country, x.year, x.gdp / p.gdp AS gdp_factor, x.co2 / p.co2 AS co2_factor,
    x.consumption / p.consumption AS consumption_factor,
    CASE
        WHEN co2_factor IS NULL THEN NULL
        WHEN gdp_factor <= 1 THEN 'no_growth'
        WHEN co2_factor < 1 THEN 'absolute'
        WHEN co2_factor < gdp_factor THEN 'relative'
        ELSE 'coupled'
    END AS status,
    CASE
        WHEN consumption_factor IS NULL THEN NULL
        WHEN gdp_factor <= 1 THEN 'no_growth'
        WHEN consumption_factor < 1 THEN 'absolute'
        WHEN consumption_factor < gdp_factor THEN 'relative'
        ELSE 'coupled'
    END AS consumption_status
FROM usable x JOIN usable p ON p.country = x.country AND p.year = x.year - 10
