WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
),
header AS (SELECT column_name FROM (DESCRIBE panel)),
checks (check_name, violations) AS (
    SELECT 'documented', count(*)
    FROM header ANTI JOIN (FROM column_meta WHERE dataset = 'panel') USING (column_name)
    UNION ALL
    SELECT 'no_whitespace', count(*)
    FROM header WHERE regexp_matches(column_name, '[\p{Z}\t-\r\x{85}]')
    UNION ALL
    SELECT 'lower_case', count(*) FROM header WHERE column_name <> lower(column_name)
    UNION ALL
    SELECT 'no_empty_rows', count(*) FROM panel ANTI JOIN long USING (country, year)
    UNION ALL
    SELECT 'no_deprecated_names', count(DISTINCT lower(country))
    FROM panel WHERE lower(country) IN ('burma', 'macedonia', 'swaziland')
)
SELECT *, violations = 0 AS passed FROM checks
