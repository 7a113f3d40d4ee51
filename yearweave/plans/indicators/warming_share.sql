WITH clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
)
SELECT c.country, c.year, c.temperature_change_from_ghg,
    w.temperature_change_from_ghg AS world_change,
    100 * c.temperature_change_from_ghg / nullif(world_change, 0)
        AS share_of_temperature_change_from_ghg
FROM clean c LEFT JOIN clean w ON w.year = c.year AND w.country = 'World'
