WITH asked AS (
  SELECT selections.*, moment
  FROM {selected_cities} AS selections ASOF JOIN {publications} ON ifnull(viewed_at, '9999-12-31') >= moment
)
SELECT filter_id, city, weather_date, nullif(moment, '0001-01-01') AS published_at, data_type, temperature_mean,
       temp_ma_3d, temp_ma_7d, temp_ma_30d, temp_anomaly, rainfall_7d_mm, rainfall_30d_mm, dry_spell_length_days
FROM asked JOIN {published_metrics} USING (moment, city)
WHERE weather_date BETWEEN first_date AND last_date
