SELECT city, weather_date, temperature_mean, temp_anomaly, temp_anomaly_zscore, temp_anomaly_label
FROM {incremental_metrics}
WHERE is_forecast AND temp_anomaly_label LIKE 'Much %'
