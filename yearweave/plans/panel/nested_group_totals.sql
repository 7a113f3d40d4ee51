WITH RECURSIVE clean AS (
    SELECT country, year, iso_code,
        CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (country, year, iso_code)))
            THEN COLUMNS(* EXCLUDE (country, year, iso_code))
        END
    FROM panel
),
plain AS (FROM country_groups WHERE base_group IS NULL),
ancestry (inner_group, outer_group) AS (
    SELECT group_name, group_name FROM plain
    UNION
    SELECT inner_group, parent_group
    FROM ancestry JOIN plain ON group_name = outer_group
    WHERE parent_group IN (SELECT group_name FROM plain)
),
members AS (
    SELECT DISTINCT outer_group AS group_name, country
    FROM memberships JOIN ancestry ON inner_group = memberships.group_name
    WHERE country IN (SELECT country FROM entities WHERE kind = 'leaf')
),
totals AS (
    SELECT group_name, year, count(*) AS members,
        sum(COLUMNS(clean.* EXCLUDE (country, year, iso_code)))
    FROM clean JOIN members USING (country)
    GROUP BY group_name, year
)
SELECT group_name, year, members, population::BIGINT AS population, gdp, co2 FROM totals
