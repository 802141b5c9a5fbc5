SELECT city, count(*) AS row_estimate, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM silver_history WHERE city IS NOT NULL
GROUP BY city
QUALIFY row_estimate * 50 >= total_rows
