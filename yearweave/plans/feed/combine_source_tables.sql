WITH standing AS (
    SELECT country, year,
        cement_co2, co2, coal_co2, consumption_co2, flaring_co2, gas_co2, land_use_change_co2,
        methane, nitrous_oxide, oil_co2, other_industry_co2, primary_energy_consumption,
        temperature_change_from_ch4, temperature_change_from_co2, temperature_change_from_ghg,
        temperature_change_from_n2o, total_ghg, total_ghg_excluding_lucf
    FROM panel
),
offers AS (
    SELECT coalesce(standard_name, entity) AS country, year, measure,
        if(unit = 'MtC', value * 3.664, value) AS value,
        if(provider = 'fuel_bureau', 2, 1) AS priority, version, obs_id
    FROM observations LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(observations.value)
        AND measure IN (
            'cement_co2', 'co2', 'coal_co2', 'consumption_co2', 'flaring_co2', 'gas_co2',
            'land_use_change_co2', 'methane', 'nitrous_oxide', 'oil_co2', 'other_industry_co2',
            'primary_energy_consumption', 'temperature_change_from_ch4',
            'temperature_change_from_co2', 'temperature_change_from_ghg',
            'temperature_change_from_n2o', 'total_ghg', 'total_ghg_excluding_lucf'
        )
    UNION ALL
    SELECT country, year, measure, if(isnan(value), NULL, value), 3, NULL, NULL
    FROM standing UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (country, year))))
),
ranked AS (
    SELECT *, ['providers', 'fallback', 'panel'][priority] AS source,
        value IS NOT NULL AND row_number() OVER (
            PARTITION BY country, year, measure ORDER BY priority, version DESC, obs_id DESC
        ) = 1 AS wins
    FROM offers
),
combined AS (
    SELECT country, year, list(source) AS offering,
        map_from_entries(list((measure, value)) FILTER (wins)) AS cells,
        map_from_entries(list((measure, source)) FILTER (wins)) AS givers
    FROM ranked
    GROUP BY ALL
)
SELECT country, year,
    [source FOR source IN ['providers', 'fallback', 'panel'] IF source IN offering] AS sources,
    cells['cement_co2'] AS cement_co2,
    givers['cement_co2'] AS cement_co2_source,
    cells['co2'] AS co2,
    givers['co2'] AS co2_source,
    cells['coal_co2'] AS coal_co2,
    givers['coal_co2'] AS coal_co2_source,
    cells['consumption_co2'] AS consumption_co2,
    givers['consumption_co2'] AS consumption_co2_source,
    cells['flaring_co2'] AS flaring_co2,
    givers['flaring_co2'] AS flaring_co2_source,
    cells['gas_co2'] AS gas_co2,
    givers['gas_co2'] AS gas_co2_source,
    cells['land_use_change_co2'] AS land_use_change_co2,
    givers['land_use_change_co2'] AS land_use_change_co2_source,
    cells['methane'] AS methane,
    givers['methane'] AS methane_source,
    cells['nitrous_oxide'] AS nitrous_oxide,
    givers['nitrous_oxide'] AS nitrous_oxide_source,
    cells['oil_co2'] AS oil_co2,
    givers['oil_co2'] AS oil_co2_source,
    cells['other_industry_co2'] AS other_industry_co2,
    givers['other_industry_co2'] AS other_industry_co2_source,
    cells['primary_energy_consumption'] AS primary_energy_consumption,
    givers['primary_energy_consumption'] AS primary_energy_consumption_source,
    cells['temperature_change_from_ch4'] AS temperature_change_from_ch4,
    givers['temperature_change_from_ch4'] AS temperature_change_from_ch4_source,
    cells['temperature_change_from_co2'] AS temperature_change_from_co2,
    givers['temperature_change_from_co2'] AS temperature_change_from_co2_source,
    cells['temperature_change_from_ghg'] AS temperature_change_from_ghg,
    givers['temperature_change_from_ghg'] AS temperature_change_from_ghg_source,
    cells['temperature_change_from_n2o'] AS temperature_change_from_n2o,
    givers['temperature_change_from_n2o'] AS temperature_change_from_n2o_source,
    cells['total_ghg'] AS total_ghg,
    givers['total_ghg'] AS total_ghg_source,
    cells['total_ghg_excluding_lucf'] AS total_ghg_excluding_lucf,
    givers['total_ghg_excluding_lucf'] AS total_ghg_excluding_lucf_source
FROM combined
