SELECT DISTINCT ON (city, weather_date) *
FROM weather_daily
ORDER BY city, weather_date, coalesce(temperature_mean, temperature_max + temperature_min) IS NULL,
         ingested_at DESC, latitude DESC, longitude DESC, temperature_max DESC, temperature_min DESC,
         temperature_mean DESC, precipitation_sum DESC, precipitation_hours DESC, wind_speed_max DESC, is_forecast DESC
