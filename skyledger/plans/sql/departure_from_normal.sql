SELECT days.city, weather_date, is_forecast, temperature_mean, temp_anomaly, normal_temp,
       round((temperature_mean - normal_temp)::DECIMAL(38, 9), 2)::DOUBLE AS temp_departure,
       round(((temperature_mean - normal_temp) / nullif(temp_stddev, 0))::DECIMAL(38, 9), 2)::DOUBLE
         AS departure_zscore,
       round((precipitation_mm - normal_rain_mm)::DECIMAL(38, 9), 2)::DOUBLE AS rain_departure_mm
FROM {daily_metrics} AS days LEFT JOIN {climate_normals} AS normals
  ON normals.city = days.city AND calendar_day = dayofyear(make_date(2024, month(weather_date), day(weather_date)))
