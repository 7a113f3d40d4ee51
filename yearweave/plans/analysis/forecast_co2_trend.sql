WITH usable AS (SELECT country, year, co2 FROM panel WHERE isfinite(co2) AND co2 > 0),
fits AS (
    SELECT country, base_year, count(*)::INT AS points,
        regr_slope(ln(co2), year) AS slope, regr_intercept(ln(co2), year) AS intercept
    FROM (SELECT *, max(year) OVER (PARTITION BY country) AS base_year FROM usable)
    WHERE year >= base_year - 9
    GROUP BY ALL
)
SELECT country, (base_year + ahead)::INT AS year, base_year, points, exp(slope) AS yearly_factor,
    exp(intercept + slope * (base_year + ahead)) AS forecast_co2
FROM fits, range(1, 6) AS horizon (ahead)
WHERE points >= 5
