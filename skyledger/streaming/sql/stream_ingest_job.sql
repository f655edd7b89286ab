SELECT DISTINCT ON (city, weather_date) * EXCLUDE (response_id, day_index)
FROM {payload_flatten}
ORDER BY city, weather_date, ingested_at DESC, response_id DESC, day_index DESC
