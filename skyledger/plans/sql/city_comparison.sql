WITH days AS {selected_metrics}
SELECT filter_id, a.city AS city_a, b.city AS city_b, count(*) AS shared_days,
       round((avg(a.temperature_mean) - avg(b.temperature_mean))::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp_diff,
       round((sum(a.precipitation_mm) - sum(b.precipitation_mm))::DECIMAL(38, 9), 2)::DOUBLE AS rain_diff_mm,
       sum(a.is_dry_day)::BIGINT AS dry_days_a, sum(b.is_dry_day)::BIGINT AS dry_days_b,
       CASE WHEN count(a.temp_anomaly + b.temp_anomaly) >= 3
             AND count(DISTINCT a.temp_anomaly) FILTER (b.temp_anomaly IS NOT NULL) > 1
             AND count(DISTINCT b.temp_anomaly) FILTER (a.temp_anomaly IS NOT NULL) > 1
            THEN round(corr(a.temp_anomaly, b.temp_anomaly)::DECIMAL(38, 9), 2)::DOUBLE END AS anomaly_correlation
FROM days AS a JOIN days AS b USING (filter_id, weather_date)
WHERE a.city < b.city
GROUP BY filter_id, a.city, b.city
