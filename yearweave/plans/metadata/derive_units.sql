-- A dimension is one number, with three digits for the power of each base unit.
WITH RECURSIVE stored(unit, dimension, size) AS (
    VALUES ('Mt', 1, 1e9), ('TWh', 1_000, 1e9), ('people', 1_000_000, 1e0),
        ('crowns, constant', 1_000_000_000, 1e0), ('°C', 1_000_000_000_000, 1e0)
),
published(unit, dimension, size) AS (
    VALUES ('million tonnes', 1, 1e9), ('terawatt-hours', 1_000, 1e9), ('persons', 1_000_000, 1e0),
        ('crowns', 1_000_000_000, 1e0), ('°C', 1_000_000_000_000, 1e0), ('%', 0, 1e-2),
        ('tonnes per person', 1 - 1_000_000, 1e3),
        ('kilowatt-hours per person', 1_000 - 1_000_000, 1e0),
        ('kilograms per crown', 1 - 1_000_000_000, 1e0),
        ('kilowatt-hours per crown', 1_000 - 1_000_000_000, 1e0),
        ('kilograms per kilowatt-hour', 1 - 1_000, 1e0)
),
measures AS (
    SELECT column_name, dimension, size
    FROM column_meta JOIN stored USING (unit)
    WHERE dataset = 'panel' AND column_name NOT IN (SELECT column_name FROM formulas)
),
passes(pass, column_name, fault, dimension, size) AS (
    SELECT 0, column_name, 'unknown_input', NULL::BIGINT, NULL::DOUBLE FROM formulas
    UNION ALL (
        WITH known AS (
            SELECT * FROM measures
            UNION ALL SELECT column_name, dimension, size FROM passes WHERE fault IS NULL
        )
        SELECT p.pass + 1, f.column_name,
            CASE WHEN a.dimension IS NULL OR b.dimension IS NULL THEN 'unknown_input'
                WHEN operation IN ('sum', 'difference')
                    AND (a.dimension <> b.dimension OR abs(a.size / b.size - 1) > 1e-9)
                THEN 'unlike_units'
            END,
            CASE WHEN operation = 'ratio' THEN a.dimension - b.dimension
                WHEN operation IN ('sum', 'difference', 'change', 'cumulative') THEN a.dimension
                ELSE 0
            END,
            CASE WHEN operation = 'ratio' THEN a.size / b.size
                WHEN operation IN ('sum', 'difference', 'change', 'cumulative') THEN a.size
                ELSE 1
            END / factor
        FROM passes p
        JOIN formulas f ON f.column_name = p.column_name
        LEFT JOIN known a ON a.column_name = f.operands[1]
        LEFT JOIN known b ON b.column_name = f.operands[-1]
        WHERE p.pass < (SELECT count(*) FROM formulas)
    )
)
SELECT column_name, unit, coalesce(fault, if(unit IS NULL, 'unnamed', 'ok')) AS status
FROM passes p
LEFT JOIN published u
    ON fault IS NULL AND u.dimension = p.dimension AND abs(p.size / u.size - 1) <= 1e-9
WHERE pass = (SELECT count(*) FROM formulas)
