WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
)
SELECT country, year,
    cement_co2 * 1e6 / people AS cement_co2_per_capita,
    (co2 + land_use_change_co2) * 1e6 / people AS co2_including_luc_per_capita,
    co2 * 1e6 / people AS co2_per_capita,
    coal_co2 * 1e6 / people AS coal_co2_per_capita,
    consumption_co2 * 1e6 / people AS consumption_co2_per_capita,
    primary_energy_consumption * 1e9 / people AS energy_per_capita,
    flaring_co2 * 1e6 / people AS flaring_co2_per_capita,
    gas_co2 * 1e6 / people AS gas_co2_per_capita,
    total_ghg_excluding_lucf * 1e6 / people AS ghg_excluding_lucf_per_capita,
    total_ghg * 1e6 / people AS ghg_per_capita,
    land_use_change_co2 * 1e6 / people AS land_use_change_co2_per_capita,
    methane * 1e6 / people AS methane_per_capita,
    nitrous_oxide * 1e6 / people AS nitrous_oxide_per_capita,
    oil_co2 * 1e6 / people AS oil_co2_per_capita,
    other_industry_co2 * 1e6 / people AS other_co2_per_capita
FROM (SELECT *, nullif(population, 0) AS people FROM clean)
