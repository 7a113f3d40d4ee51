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
    100 * COLUMNS('.*co2.*')
        / nullif(sum(if(kind = 'leaf', COLUMNS('.*co2.*'), NULL)) OVER (PARTITION BY year), 0)
        AS "share_global_\0"
FROM series LEFT JOIN entities USING (country)
