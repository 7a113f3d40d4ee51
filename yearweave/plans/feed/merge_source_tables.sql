WITH kinds(source, measures) AS (
    VALUES
        ('carbon', ['co2', 'coal_co2', 'oil_co2', 'gas_co2', 'cement_co2', 'flaring_co2',
            'other_industry_co2', 'consumption_co2', 'land_use_change_co2']),
        ('energy', ['primary_energy_consumption']),
        ('gases', ['methane', 'nitrous_oxide', 'total_ghg', 'total_ghg_excluding_lucf']),
        ('warming', ['temperature_change_from_ch4', 'temperature_change_from_co2',
            'temperature_change_from_ghg', 'temperature_change_from_n2o'])
),
winners AS (
    SELECT coalesce(standard_name, entity) AS country, year, measure, source,
        if(unit = 'MtC', value * 3.664, value) AS value
    FROM observations
    JOIN (SELECT source, unnest(measures) AS measure FROM kinds) USING (measure)
    LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(observations.value)
    QUALIFY row_number() OVER (
        PARTITION BY country, year, measure
        ORDER BY provider = 'fuel_bureau', version DESC, obs_id DESC
    ) = 1
),
merged AS (
    SELECT country, year, map_from_entries(list((measure, value))) AS cells,
        list_sort(list(DISTINCT source)) AS reporting
    FROM winners
    GROUP BY ALL
),
estimates AS (SELECT DISTINCT *, ['denominators'] AS estimating FROM denominators)
SELECT country, year, list_concat(reporting, estimating) AS sources,
    cells['co2'] AS co2,
    cells['coal_co2'] AS coal_co2,
    cells['oil_co2'] AS oil_co2,
    cells['gas_co2'] AS gas_co2,
    cells['cement_co2'] AS cement_co2,
    cells['flaring_co2'] AS flaring_co2,
    cells['other_industry_co2'] AS other_industry_co2,
    cells['consumption_co2'] AS consumption_co2,
    cells['land_use_change_co2'] AS land_use_change_co2,
    cells['primary_energy_consumption'] AS primary_energy_consumption,
    cells['methane'] AS methane,
    cells['nitrous_oxide'] AS nitrous_oxide,
    cells['total_ghg'] AS total_ghg,
    cells['total_ghg_excluding_lucf'] AS total_ghg_excluding_lucf,
    cells['temperature_change_from_ch4'] AS temperature_change_from_ch4,
    cells['temperature_change_from_co2'] AS temperature_change_from_co2,
    cells['temperature_change_from_ghg'] AS temperature_change_from_ghg,
    cells['temperature_change_from_n2o'] AS temperature_change_from_n2o,
    population, if(isnan(gdp), NULL, gdp) AS gdp
FROM merged FULL JOIN estimates USING (country, year)
