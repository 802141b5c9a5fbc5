WITH counts AS (
    SELECT country, ingestion_date AS counted_date, count(*) AS n FROM silver_history
    WHERE country IS NOT NULL AND ingestion_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT *, unnest(range(8))::INT AS days_back
    FROM (SELECT DISTINCT country, unnest((SELECT list(DISTINCT counted_date) FROM counts)) AS ingestion_date FROM counts)
)
SELECT calendar.country, ingestion_date, max(coalesce(n, 0)) FILTER (days_back = 0) AS row_count,
       (median(coalesce(n, 0)) FILTER (days_back > 0))::BIGINT AS usual_count,
       CASE WHEN usual_count = 0 THEN 'no_baseline' WHEN row_count < 0.75 * usual_count THEN 'low'
            WHEN row_count > 1.25 * usual_count THEN 'high' ELSE 'ok' END AS status
FROM calendar LEFT JOIN counts ON calendar.country = counts.country AND counted_date = ingestion_date - days_back
GROUP BY calendar.country, ingestion_date
