WITH readings AS (
  SELECT city, weather_date, kind, value, if(kind = 'cold', -value, value) AS strength
  FROM (UNPIVOT {clean_daily}
        ON temperature_max AS heat, temperature_min AS cold, precipitation_mm AS rain, wind_speed_max_kmh AS wind
        INTO NAME kind VALUE value)
  WHERE is_forecast = false
), records AS (
  SELECT *, max(strength) OVER earlier AS beaten FROM readings
  WINDOW earlier AS (PARTITION BY city, kind, month(weather_date) ORDER BY weather_date
                     ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)
  QUALIFY count(*) OVER earlier >= 30 AND strength > beaten
)
SELECT new.city, new.weather_date, new.kind, new.value, old.value AS previous_record,
       min(old.weather_date) AS previous_date
FROM records AS new JOIN readings AS old
  ON old.city = new.city AND old.kind = new.kind AND month(old.weather_date) = month(new.weather_date)
 AND old.strength = new.beaten
GROUP BY ALL
