WITH newest AS (
    SELECT provider, coalesce(standard_name, entity) AS country, year, value
    FROM observations LEFT JOIN aliases ON raw_name = entity
    WHERE trim(entity, ' ') <> '' AND year BETWEEN -10000 AND 2100
        AND unit IS NOT NULL AND isfinite(value) AND measure = 'primary_energy_consumption'
    QUALIFY row_number() OVER (
        PARTITION BY provider, country, year ORDER BY version DESC, obs_id DESC
    ) = 1
),
rivals AS (
    SELECT country, year, coalesce(p.provider, f.provider) AS provider,
        p.value AS own, f.value AS other
    FROM (FROM newest WHERE provider = 'power_almanac') p
    FULL JOIN (FROM newest WHERE provider = 'fuel_bureau') f USING (country, year)
)
SELECT r.country, r.year,
    coalesce(r.own, r.other * (a.own / a.other), r.other) AS primary_energy_consumption,
    r.provider, a.year AS anchor_year, a.own / a.other AS splice_factor
FROM rivals r
LEFT JOIN rivals a ON a.country = r.country AND r.own IS NULL AND a.own > 0 AND a.other > 0
QUALIFY row_number() OVER (PARTITION BY r.country, r.year ORDER BY abs(a.year - r.year), a.year) = 1
