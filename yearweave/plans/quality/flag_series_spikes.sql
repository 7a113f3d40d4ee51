WITH usable AS (SELECT country, year, co2 FROM panel WHERE isfinite(co2) AND co2 > 0)
SELECT x.country, x.year, x.co2, count(*)::INT AS neighbours, median(n.co2) AS typical,
    x.co2 / typical AS ratio
FROM usable x JOIN usable n ON n.country = x.country AND abs(n.year - x.year) BETWEEN 1 AND 3
GROUP BY x.country, x.year, x.co2
HAVING neighbours >= 3 AND (x.co2 > 3 * typical OR 3 * x.co2 < typical)
