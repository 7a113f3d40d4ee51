SELECT DISTINCT obs_id, entity, year, measure,
    if(o.unit = 'MtC', 'MtCO2', o.unit) AS unit,
    if(isnan(value), NULL, if(o.unit = 'MtC', value * 3.664, value)) AS value,
    coalesce(o.unit = 'MtC', false) AS converted
FROM observations o
