SELECT lower(trim(raw_name, ' ')) AS folded_name, count(*) AS spellings,
    list_sort(list(DISTINCT standard_name)) AS targets
FROM aliases
GROUP BY ALL
HAVING count(DISTINCT standard_name) > 1
