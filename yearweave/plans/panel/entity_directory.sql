SELECT country, row_number() OVER (ORDER BY country) AS position,
    arg_min_null(iso_code, year) AS iso_code, min(year) AS first_year, max(year) AS last_year,
    count(*) AS year_count, max(year) = (SELECT max(year) FROM panel) AS is_current
FROM panel
GROUP BY country
