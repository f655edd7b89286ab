WITH lives AS (
  SELECT weather_id, list(temperature_mean ORDER BY valid_from) FILTER (is_forecast) AS forecasts,
         list(temperature_mean ORDER BY valid_from) FILTER (NOT is_forecast) AS observations,
         min(valid_from) FILTER (NOT is_forecast) AS observed_from
  FROM {history_backfill} GROUP BY weather_id
)
SELECT weather_id, len(forecasts) AS forecast_versions,
       forecasts[1] AS first_forecast_mean, forecasts[-1] AS last_forecast_mean,
       round((list_max(forecasts) - list_min(forecasts))::DECIMAL(38, 9), 2)::DOUBLE AS forecast_spread,
       observed_from, observations[-1] AS observed_mean
FROM lives
WHERE len(forecasts) > 0
