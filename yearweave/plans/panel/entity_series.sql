WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
)
SELECT year, row_number() OVER (ORDER BY year)::INT AS position, population, gdp,
    cement_co2, co2, coal_co2, consumption_co2, flaring_co2, gas_co2, land_use_change_co2,
    methane, nitrous_oxide, oil_co2, other_industry_co2, primary_energy_consumption,
    temperature_change_from_ch4, temperature_change_from_co2, temperature_change_from_ghg,
    temperature_change_from_n2o, total_ghg, total_ghg_excluding_lucf
FROM clean
WHERE country = 'World'
