-- The row that each load keeps for a day, cleaned. An unusable row has a null mean.
SELECT concat(city, '|', strftime(weather_date, '%Y-%m-%d')) AS weather_id,
       city, latitude, longitude, weather_date, temperature_max, temperature_min,
       ifnull(temperature_mean, 0.5 * (temperature_min + temperature_max)) AS temperature_mean,
       ifnull(precipitation_sum, 0) AS precipitation_mm, ifnull(precipitation_hours, 0) AS precipitation_hours,
       wind_speed_max AS wind_speed_max_kmh, is_forecast, ingested_at, arrived_at AS seen_at
FROM {keyed_loads}
