SELECT region_name, weather_date, count(*) AS cities, count(*) FILTER (is_forecast) AS forecast_cities,
       count(*) FILTER (precipitation_mm < 1) AS dry_cities,
       round(avg(temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS avg_temp,
       round(avg(precipitation_mm)::DECIMAL(38, 9), 2)::DOUBLE AS avg_rain_mm,
       round(avg(temp_anomaly)::DECIMAL(38, 9), 2)::DOUBLE AS avg_anomaly,
       max(dry_spell_length_days) AS longest_dry_spell
FROM {daily_metrics}
LEFT JOIN (SELECT DISTINCT city, region_name FROM locations WHERE region_name IS NOT NULL) USING (city)
GROUP BY ALL
