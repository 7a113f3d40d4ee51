WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
series AS (
    SELECT country, year, cement_co2, co2, co2 + land_use_change_co2 AS co2_including_luc, coal_co2,
        flaring_co2, gas_co2, land_use_change_co2 AS luc_co2, oil_co2, other_industry_co2 AS other_co2
    FROM clean
)
SELECT country, year,
    if(COLUMNS('.*co2.*') IS NULL, NULL, sum(COLUMNS('.*co2.*')) OVER to_date) AS "cumulative_\0"
FROM series
WINDOW to_date AS (PARTITION BY country ORDER BY year)
