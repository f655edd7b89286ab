SELECT weather_date, if(temp_anomaly_zscore > 0, 'warm', 'cold') AS side,
       row_number() OVER (PARTITION BY weather_date, side ORDER BY -abs(temp_anomaly_zscore), city)::INT AS place,
       city, temperature_mean, temp_anomaly, temp_anomaly_zscore
FROM {daily_metrics}
WHERE is_forecast = false AND temp_anomaly_zscore <> 0
QUALIFY place <= 10
