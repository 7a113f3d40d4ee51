WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value)
),
winners AS (
    SELECT country, year, measure, value
    FROM kept
    WHERE measure IN (
        'cement_co2', 'co2', 'coal_co2', 'consumption_co2', 'flaring_co2', 'gas_co2',
        'land_use_change_co2', 'methane', 'nitrous_oxide', 'oil_co2', 'other_industry_co2',
        'primary_energy_consumption', 'temperature_change_from_ch4',
        'temperature_change_from_co2', 'temperature_change_from_ghg',
        'temperature_change_from_n2o', 'total_ghg', 'total_ghg_excluding_lucf'
    )
    QUALIFY row_number() OVER (
        PARTITION BY country, year, measure
        ORDER BY provider = 'fuel_bureau', version DESC, obs_id DESC
    ) = 1
),
merged AS (
    SELECT country, year, map_from_entries(list((measure, value))) AS cells FROM winners GROUP BY ALL
),
refreshed AS (
    SELECT coalesce(m.country, p.country) AS country, coalesce(m.year, p.year) AS year,
        iso_code, population,
        coalesce(
            cells[alias(COLUMNS(p.* EXCLUDE (country, year, iso_code, population)))],
            COLUMNS(p.* EXCLUDE (country, year, iso_code, population))
        ),
        CASE WHEN p.year IS NULL THEN 'inserted' WHEN m.year IS NULL THEN 'kept' ELSE 'updated' END
            AS action
    FROM clean p FULL JOIN merged m ON m.country = p.country AND m.year = p.year
)
SELECT country, year, iso_code, population, gdp,
    cement_co2, co2, coal_co2, consumption_co2, flaring_co2, gas_co2, land_use_change_co2,
    methane, nitrous_oxide, oil_co2, other_industry_co2, primary_energy_consumption,
    temperature_change_from_ch4, temperature_change_from_co2, temperature_change_from_ghg,
    temperature_change_from_n2o, total_ghg, total_ghg_excluding_lucf,
    action
FROM refreshed
