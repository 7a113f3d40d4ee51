WITH expected AS (
    SELECT country, count(year) AS row_count, max(year) FILTER (NOT isnan(co2)) AS last_year
    FROM entities LEFT JOIN panel USING (country)
    WHERE kind = 'leaf' AND fold_into IS NULL
    GROUP BY country
)
SELECT country,
    CASE WHEN row_count = 0 THEN 'no_rows' WHEN last_year IS NULL THEN 'no_values' ELSE 'ended' END
        AS finding,
    last_year
FROM expected
WHERE last_year IS NULL OR last_year < (SELECT max(year) FROM panel)
