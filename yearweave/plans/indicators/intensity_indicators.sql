WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
)
SELECT country, year,
    co2 + land_use_change_co2 AS co2_including_luc,
    co2_including_luc * 1e9 / nullif(gdp, 0) AS co2_including_luc_per_gdp,
    co2_including_luc / nullif(primary_energy_consumption, 0) AS co2_including_luc_per_unit_energy,
    co2 * 1e9 / nullif(gdp, 0) AS co2_per_gdp,
    co2 / nullif(primary_energy_consumption, 0) AS co2_per_unit_energy,
    consumption_co2 * 1e9 / nullif(gdp, 0) AS consumption_co2_per_gdp,
    primary_energy_consumption * 1e9 / nullif(gdp, 0) AS energy_per_gdp
FROM clean
