WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
series AS (SELECT country, year, co2, co2 + land_use_change_co2 AS total FROM clean)
SELECT x.country, x.year,
    x.co2 - p.co2 AS co2_growth_abs,
    100 * (x.co2 - p.co2) / nullif(p.co2, 0) AS co2_growth_prct,
    x.total - p.total AS co2_including_luc_growth_abs,
    100 * (x.total - p.total) / nullif(p.total, 0) AS co2_including_luc_growth_prct
FROM series x LEFT JOIN series p ON p.country = x.country AND p.year = x.year - 1
