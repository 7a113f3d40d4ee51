WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
)
SELECT country, year, consumption_co2 - co2 AS trade_co2,
    100 * trade_co2 / nullif(co2, 0) AS trade_co2_share
FROM clean
