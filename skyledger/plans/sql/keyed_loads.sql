SELECT DISTINCT ON (arrived_at, city, weather_date) *
FROM weather_loads
WHERE city IS NOT NULL
ORDER BY arrived_at, city, weather_date,
         ingested_at DESC, latitude DESC, longitude DESC, temperature_max DESC, temperature_min DESC,
         temperature_mean DESC, precipitation_sum DESC, precipitation_hours DESC, wind_speed_max DESC, is_forecast DESC
