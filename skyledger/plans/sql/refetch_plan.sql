WITH wanted AS (
  SELECT DISTINCT city, days_back::INT AS days_back,
         (SELECT max(ingested_at)::DATE FROM weather_daily) - days_back::INT AS weather_date
  FROM locations, range(1, 93) AS look_back(days_back)
)
SELECT city, count(*) AS unsettled_days, min(weather_date) AS first_unsettled_date, max(days_back) AS past_days
FROM wanted ANTI JOIN (FROM {clean_daily} WHERE is_forecast = false) USING (city, weather_date)
WHERE city IS NOT NULL AND weather_date IS NOT NULL
GROUP BY city
