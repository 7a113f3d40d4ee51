WITH RECURSIVE renames AS (FROM aliases WHERE raw_name <> standard_name),
walks (raw_name, reached, passed) AS (
    SELECT raw_name, raw_name, []::TEXT[] FROM aliases
    UNION ALL
    SELECT w.raw_name, standard_name, list_append(passed, reached)
    FROM walks w JOIN renames r ON r.raw_name = reached
    WHERE NOT list_contains(passed, reached)
),
ends AS (FROM walks WHERE reached NOT IN (SELECT raw_name FROM renames))
SELECT raw_name, reached AS final_name, len(passed)::INT AS hops, reached IS NULL AS looping,
    country IS NOT NULL AS known
FROM aliases LEFT JOIN ends USING (raw_name) LEFT JOIN entities ON country = reached
