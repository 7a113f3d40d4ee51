WITH kept AS (
    SELECT DISTINCT o.* REPLACE (if(unit = 'MtC', value * 3.664, value) AS value),
        coalesce(standard_name, entity) AS country
    FROM observations o LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value) AND measure = 'co2'
),
newest AS (
    SELECT country, year, value
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY country, year ORDER BY version DESC, obs_id DESC) = 1
),
members AS (
    SELECT DISTINCT group_name, country
    FROM memberships JOIN country_groups USING (group_name)
    WHERE base_group IS NULL AND country IN (SELECT country FROM entities WHERE kind = 'leaf')
)
SELECT group_name, year, count(*) AS reporters, sum(value) AS co2
FROM newest JOIN members USING (country)
GROUP BY ALL
