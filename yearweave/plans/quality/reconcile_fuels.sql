WITH long AS (
    FROM (SELECT country, year, COLUMNS(* EXCLUDE (country, year, iso_code))::DOUBLE FROM panel)
    UNPIVOT (value FOR indicator IN (COLUMNS(* EXCLUDE (country, year))))
    WHERE NOT isnan(value)
),
fuels AS (
    SELECT country, year, sum(value) AS fuel_total, count(*)::INT AS fuels_present
    FROM long
    WHERE indicator IN (
        'coal_co2', 'oil_co2', 'gas_co2', 'cement_co2', 'flaring_co2', 'other_industry_co2'
    )
    GROUP BY ALL
)
SELECT country, year, co2, fuel_total, fuels_present, co2 - fuel_total AS gap
FROM panel JOIN fuels USING (country, year)
WHERE NOT isnan(co2) AND abs(gap) > 0.001 + 0.01 * abs(co2)
