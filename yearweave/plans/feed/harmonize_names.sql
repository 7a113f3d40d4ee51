SELECT DISTINCT obs_id, provider, version, coalesce(standard_name, entity) AS country,
    year, measure, unit, if(isnan(value), NULL, value) AS value,
    coalesce(standard_name <> entity, false) AS renamed,
    entities.country IS NOT NULL AS known
FROM observations
LEFT JOIN aliases ON raw_name = entity
LEFT JOIN entities ON entities.country = coalesce(standard_name, entity)
