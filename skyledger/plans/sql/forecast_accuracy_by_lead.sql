WITH errors AS (
  SELECT lead_days, forecast.temperature_max - truth.temperature_max AS temperature_max,
         forecast.temperature_min - truth.temperature_min AS temperature_min,
         forecast.temperature_mean - truth.temperature_mean AS temperature_mean,
         forecast.precipitation_mm - truth.precipitation_mm AS precipitation_mm,
         forecast.wind_speed_max_kmh - truth.wind_speed_max_kmh AS wind_speed_max_kmh
  FROM {verified_forecasts}
)
SELECT lead_days, measure, count(*) AS pairs, round(avg(miss)::DECIMAL(38, 9), 2)::DOUBLE AS bias,
       round(avg(abs(miss))::DECIMAL(38, 9), 2)::DOUBLE AS mae,
       round(sqrt(avg(miss * miss))::DECIMAL(38, 9), 2)::DOUBLE AS rmse
FROM (UNPIVOT errors ON COLUMNS(* EXCLUDE (lead_days)) INTO NAME measure VALUE miss)
GROUP BY ALL
