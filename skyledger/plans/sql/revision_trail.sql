SELECT new.weather_id, row_number() OVER (PARTITION BY new.weather_id ORDER BY new.valid_from)::INT AS version_no,
       new.valid_from, new.is_forecast, new.temperature_mean, new.precipitation_mm,
       round((new.temperature_mean - old.temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS mean_change,
       round((new.precipitation_mm - old.precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS rain_change,
       CASE WHEN old IS NOT NULL THEN concat_ws(',',
         if(new.temperature_max IS DISTINCT FROM old.temperature_max, 'temperature_max', NULL),
         if(new.temperature_min IS DISTINCT FROM old.temperature_min, 'temperature_min', NULL),
         if(new.temperature_mean IS DISTINCT FROM old.temperature_mean, 'temperature_mean', NULL),
         if(new.precipitation_mm IS DISTINCT FROM old.precipitation_mm, 'precipitation_mm', NULL),
         if(new.wind_speed_max_kmh IS DISTINCT FROM old.wind_speed_max_kmh, 'wind_speed_max_kmh', NULL),
         if(new.is_forecast IS DISTINCT FROM old.is_forecast, 'is_forecast', NULL)) END AS changed_columns,
       (old.is_forecast AND NOT new.is_forecast) IS TRUE AS became_observed
FROM {version_steps}
