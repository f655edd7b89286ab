SELECT new.weather_id, new.valid_from AS observed_at, (new.weather_date - old.ingested_at::DATE)::INT AS lead_days,
       old.temperature_mean AS forecast_mean, new.temperature_mean AS observed_mean,
       round((forecast_mean - observed_mean)::DECIMAL(38, 9), 2)::DOUBLE AS error
FROM {version_steps}
WHERE NOT new.is_forecast
QUALIFY new.valid_from = min(new.valid_from) OVER (PARTITION BY new.weather_id) AND old.is_forecast
