SELECT DISTINCT city, latitude, longitude,
  'temperature_2m_max,temperature_2m_min,temperature_2m_mean,precipitation_sum,precipitation_hours,wind_speed_10m_max'
    AS daily,
  92 AS past_days, 16 AS forecast_days, 'auto' AS timezone, 'celsius' AS temperature_unit, 'mm' AS precipitation_unit
FROM locations
WHERE city IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
