SELECT provider, version, coalesce(standard_name, entity) AS country, year, measure,
    count(*) AS row_count, count(DISTINCT obs_id) AS id_count,
    count(DISTINCT if(isnan(value), NULL, value)) AS value_count, value_count > 1 AS conflict
FROM observations LEFT JOIN aliases ON raw_name = entity
WHERE entity IS NOT NULL AND year IS NOT NULL
GROUP BY provider, version, country, year, measure
HAVING row_count > 1
