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
)
SELECT label, count(DISTINCT column_id) AS column_count, count(DISTINCT dataset) AS dataset_count,
    count(*) FILTER (leads) AS lead_count,
    max(string_split(o.date_published, '-')[1]) AS publication_year
FROM (SELECT *, place = min(place) OVER (PARTITION BY column_id) AS leads FROM cited)
GROUP BY label
