WITH judged AS (
    SELECT provider, version, CASE
        WHEN row_number() OVER (PARTITION BY obs_id) > 1 THEN 'repeat'
        WHEN entity IS NULL OR trim(entity, ' ') = '' THEN 'no_entity'
        WHEN year IS NULL OR year NOT BETWEEN -10000 AND 2100 THEN 'bad_year'
        WHEN measure NOT IN (
            'cement_co2', 'co2', 'coal_co2', 'consumption_co2', 'flaring_co2', 'gas_co2',
            'land_use_change_co2', 'methane', 'nitrous_oxide', 'oil_co2', 'other_industry_co2',
            'primary_energy_consumption', 'temperature_change_from_ch4',
            'temperature_change_from_co2', 'temperature_change_from_ghg',
            'temperature_change_from_n2o', 'total_ghg', 'total_ghg_excluding_lucf'
        ) THEN 'unknown_measure'
        WHEN unit IS NULL THEN 'no_unit'
        WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value'
        ELSE 'accepted'
    END AS outcome
    FROM observations
)
SELECT provider, version, outcome, count(*) AS row_count FROM judged GROUP BY ALL
