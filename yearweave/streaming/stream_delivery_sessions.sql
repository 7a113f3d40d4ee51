WITH marked AS (
    SELECT *, epoch_us(sent_at) - lag(epoch_us(sent_at)) OVER sender > 1800000000 AS is_new
    FROM observations
    WHERE entity IS NOT NULL
    WINDOW sender AS (PARTITION BY provider, entity ORDER BY sent_at)
),
numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER sender AS delivery
    FROM marked
    WINDOW sender AS (PARTITION BY provider, entity ORDER BY sent_at)
)
SELECT provider, entity, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
    count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM numbered
GROUP BY provider, entity, delivery
