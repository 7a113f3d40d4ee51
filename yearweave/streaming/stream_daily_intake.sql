SELECT provider, make_timestamp(epoch_us(sent_at))::DATE AS sent_day, count(*) AS row_count,
    count(DISTINCT obs_id) AS id_count,
    count(DISTINCT obs_id) FILTER (value IS NULL OR isnan(value)) AS missing_count,
    max(version) AS newest_version
FROM observations
GROUP BY ALL
