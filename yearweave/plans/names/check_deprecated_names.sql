WITH used (table_name, name) AS (
    SELECT 'panel', country FROM panel
    UNION ALL
    SELECT 'observations', entity FROM observations
    UNION ALL
    SELECT 'memberships', country FROM memberships
)
SELECT table_name, name, count(*) AS row_count
FROM used
WHERE lower(name) IN ('burma', 'macedonia', 'swaziland')
    OR lower(name) IN (SELECT lower(raw_name) FROM aliases WHERE reason = 'renamed')
GROUP BY ALL
