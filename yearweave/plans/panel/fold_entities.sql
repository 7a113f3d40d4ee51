WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
events AS (
    SELECT c.country, c.fold_into AS parent
    FROM entities c JOIN entities p ON p.country = c.fold_into
    WHERE c.kind = 'leaf' AND p.kind = 'leaf' AND p.fold_into IS NULL
),
folded AS (
    SELECT country, year, sum(COLUMNS(* EXCLUDE (country, year, iso_code)))
    FROM (
        FROM clean
        UNION ALL
        SELECT clean.* REPLACE (parent AS country) FROM clean JOIN events USING (country)
    )
    GROUP BY country, year
)
SELECT country, year, if(parent IS NULL, kind, 'folded') AS kind,
    cement_co2, co2, coal_co2, consumption_co2, flaring_co2, gas_co2, land_use_change_co2,
    methane, nitrous_oxide, oil_co2, other_industry_co2, primary_energy_consumption,
    temperature_change_from_ch4, temperature_change_from_co2, temperature_change_from_ghg,
    temperature_change_from_n2o, total_ghg, total_ghg_excluding_lucf
FROM folded LEFT JOIN entities USING (country) LEFT JOIN events USING (country)
