WITH listings AS (
    SELECT group_name, country, kind FROM memberships JOIN country_groups USING (group_name)
)
SELECT group_name, country, 'unknown_group' AS finding
FROM memberships ANTI JOIN country_groups USING (group_name)
UNION
SELECT group_name, country, 'unknown_country' FROM memberships ANTI JOIN entities USING (country)
UNION
SELECT group_name, country, 'not_leaf'
FROM memberships JOIN entities USING (country) WHERE kind <> 'leaf'
UNION
SELECT a.group_name, country, 'overlap'
FROM listings a JOIN listings b USING (country, kind)
WHERE kind IN ('continent', 'income') AND a.group_name <> b.group_name
