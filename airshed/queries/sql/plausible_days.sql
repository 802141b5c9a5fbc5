-- Gold for the dated rows, with impossible temperatures and AQI values left out.
WITH readings AS (
    SELECT * REPLACE (CASE WHEN temperature_c BETWEEN -90 AND 60 THEN temperature_c END AS temperature_c,
                      CASE WHEN us_aqi BETWEEN 0 AND 500 THEN us_aqi END AS us_aqi)
    FROM ${dated_readings}
)
SELECT * FROM ${summary_of_readings}
