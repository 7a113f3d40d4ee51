WITH newest AS (
    SELECT dataset, release_id, data_csv AS "data.csv", data_json AS "data.json"
    FROM release_archive
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY version DESC, release_id DESC) = 1
)
SELECT 'data/' || dataset || '/' || file_name AS object_key, release_id,
    strlen(body) AS size_bytes, sha256(body) AS sha256
FROM newest UNPIVOT (body FOR file_name IN ("data.csv", "data.json"))
