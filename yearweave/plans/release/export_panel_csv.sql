WITH texts AS (
    SELECT row_number() OVER (ORDER BY panel.country, year) AS line_no,
        year,
        coalesce(population::TEXT, '') AS population,
        if(
            regexp_matches(COLUMNS(['country', 'iso_code']), '[,"\r\n]'),
            '"' || replace(COLUMNS(['country', 'iso_code']), '"', '""') || '"',
            coalesce(COLUMNS(['country', 'iso_code']), '')
        ),
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code, population)))
            THEN printf('%.3f', COLUMNS(* EXCLUDE (country, year, iso_code, population)))
            ELSE ''
        END
    FROM panel
)
SELECT 0::BIGINT AS line_no,
    'country,year,iso_code,population,gdp,' || string_agg(column_name ORDER BY column_name) AS line
FROM (DESCRIBE panel)
WHERE column_name NOT IN ('country', 'year', 'iso_code', 'population', 'gdp')
UNION ALL
SELECT line_no, concat_ws(
    ',', country, year, iso_code, population, gdp,
    cement_co2, co2, coal_co2, consumption_co2, flaring_co2, gas_co2, land_use_change_co2,
    methane, nitrous_oxide, oil_co2, other_industry_co2, primary_energy_consumption,
    temperature_change_from_ch4, temperature_change_from_co2, temperature_change_from_ghg,
    temperature_change_from_n2o, total_ghg, total_ghg_excluding_lucf
)
FROM texts
