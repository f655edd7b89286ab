SELECT city, date_trunc('month', weather_date)::DATE AS month_start,
       count(*) FILTER (temp_anomaly_label = 'Much warmer than normal') AS much_warmer,
       count(*) FILTER (temp_anomaly_label = 'Warmer than normal') AS warmer,
       count(*) FILTER (temp_anomaly_label = 'Near normal') AS near_normal,
       count(*) FILTER (temp_anomaly_label = 'Cooler than normal') AS cooler,
       count(*) FILTER (temp_anomaly_label = 'Much cooler than normal') AS much_cooler,
       count(*) - count(temp_anomaly_label) AS unlabelled
FROM {daily_metrics}
WHERE is_forecast = false
GROUP BY ALL
