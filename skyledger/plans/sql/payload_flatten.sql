WITH days AS (
  SELECT *, generate_subscripts(dates, 1) AS i FROM {decoded_responses} WHERE status = 'ok'
)
SELECT response_id, (i - 1)::INT AS day_index, city, latitude, longitude, dates[i]::DATE AS weather_date,
       measures[1][i]::DOUBLE AS temperature_max, measures[2][i]::DOUBLE AS temperature_min,
       measures[3][i]::DOUBLE AS temperature_mean, measures[4][i]::DOUBLE AS precipitation_sum,
       measures[5][i]::DOUBLE AS precipitation_hours, measures[6][i]::DOUBLE AS wind_speed_max,
       weather_date > (ingested_at + to_seconds(ifnull(utc_offset::DOUBLE, 0)))::DATE AS is_forecast, ingested_at
FROM days
