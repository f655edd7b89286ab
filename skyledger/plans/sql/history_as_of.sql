SELECT filter_id, weather_id, city, weather_date, temperature_max, temperature_min, temperature_mean,
       precipitation_mm, wind_speed_max_kmh, is_forecast, valid_from
FROM {selected_cities} JOIN {history_backfill} USING (city)
WHERE weather_date BETWEEN first_date AND last_date
  AND if(viewed_at IS NULL, valid_to IS NULL, viewed_at >= valid_from AND viewed_at < ifnull(valid_to, 'infinity'))
