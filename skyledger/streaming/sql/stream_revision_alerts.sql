SELECT new.city, new.weather_date, new.valid_from AS arrived_at,
       round((new.temperature_mean - old.temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS mean_change,
       CASE (new.precipitation_mm >= 1)::INT - (old.precipitation_mm >= 1)::INT
            WHEN 1 THEN 'to_wet' WHEN -1 THEN 'to_dry' END AS rain_flip
FROM {version_steps}
WHERE new.is_forecast AND old.is_forecast AND (abs(mean_change) >= 3 OR rain_flip IS NOT NULL)
