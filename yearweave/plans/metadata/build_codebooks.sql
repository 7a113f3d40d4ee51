WITH cited AS (
    SELECT column_id, dataset, place, o,
        coalesce(
            nullif(o.attribution, ''),
            coalesce(o.producer, 'None') || ' - '
                || coalesce(nullif(o.title, ''), o.title_snapshot, 'None')
                || ' (' || coalesce(string_split(o.date_published, '-')[1], 'None') || ')'
        ) || coalesce(' [' || nullif(o.url_main, '') || ']', '') AS label
    FROM (SELECT *, unnest(origins) AS o, generate_subscripts(origins, 1) AS place FROM column_meta)
    WHERE o IS NOT NULL
),
sources AS (
    SELECT column_id, string_agg(label, '; ' ORDER BY place) AS source
    FROM (SELECT column_id, label, min(place) AS place FROM cited GROUP BY ALL)
    GROUP BY ALL
),
entries AS (
    SELECT dataset, column_name,
        row_number() OVER (
            PARTITION BY dataset
            ORDER BY list_position(['country', 'year', 'iso_code', 'population', 'gdp'], column_name),
                column_name
        )::INT AS position,
        coalesce(title_public, title, '') AS heading,
        heading || ' - ' || nullif(description_short, '') AS joined,
        CASE
            WHEN contains(joined, '(#dod:')
                THEN translate(regexp_replace(joined, '\(#dod:.*\)', '', 'g'), '[]', '')
            ELSE coalesce(joined, heading)
        END AS description,
        coalesce(unit, '') AS unit,
        coalesce(source, '') AS source
    FROM column_meta LEFT JOIN sources USING (column_id)
)
SELECT dataset, position, column_name, description, unit, source
FROM entries
WHERE dataset IN (
    SELECT dataset
    FROM column_meta
    WHERE column_name IN ['country', 'year', 'iso_code', 'population', 'gdp']
    GROUP BY dataset
    HAVING count(DISTINCT column_name) = 5
)
