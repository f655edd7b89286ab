WITH batch AS (
  SELECT DISTINCT ON (city, weather_date) * EXCLUDE (response_id, day_index)
  FROM {payload_flatten}
  WHERE ingested_at NOT IN (SELECT ingested_at FROM {payload_validation} WHERE status <> 'ok')
  ORDER BY city, weather_date, ingested_at DESC, response_id DESC, day_index DESC
)
SELECT stored.* FROM weather_daily AS stored ANTI JOIN batch USING (city, weather_date)
UNION ALL
SELECT batch.* FROM batch LEFT JOIN weather_daily USING (city, weather_date)
