SELECT filter_id, metrics.*
FROM {selected_cities} JOIN {daily_metrics} AS metrics USING (city)
WHERE weather_date BETWEEN first_date AND last_date
