WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
)
SELECT country, indicator, lag(year) OVER series + 1 AS gap_start, year - 1 AS gap_end,
    gap_end - gap_start + 1 AS gap_years
FROM long
WINDOW series AS (PARTITION BY country, indicator ORDER BY year)
QUALIFY gap_years > 0
