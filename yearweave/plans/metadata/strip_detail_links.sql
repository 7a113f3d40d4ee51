SELECT column_id,
    if(linked, translate(regexp_replace(body, '\(#dod:.*\)', '', 'g'), '[]', ''), body) AS greedy,
    if(linked, translate(regexp_replace(body, '\(#dod:.*?\)', '', 'g'), '[]', ''), body) AS per_link
FROM (
    SELECT column_id, description_short AS body, contains(body, '(#dod:') AS linked FROM column_meta
)
WHERE body IS NOT NULL
