WITH history AS {history_backfill}
SELECT (forecast.weather_date - forecast.ingested_at::DATE)::INT AS lead_days, forecast, truth
FROM history AS forecast JOIN history AS truth ON forecast.weather_id = truth.weather_id
WHERE forecast.is_forecast AND truth.valid_to IS NULL AND NOT truth.is_forecast
