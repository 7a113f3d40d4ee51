WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
)
SELECT country, indicator, year, value,
    max(year) OVER (PARTITION BY indicator) - year AS years_behind,
    count(*) OVER series AS years_with_data
FROM long
WINDOW series AS (PARTITION BY country, indicator)
QUALIFY year = max(year) OVER series
