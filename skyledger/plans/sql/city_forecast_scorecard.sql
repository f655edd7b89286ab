WITH errors AS (
  SELECT forecast.city, forecast.weather_date, forecast.temperature_mean - truth.temperature_mean AS miss,
         round(abs(miss)::DECIMAL(38, 9), 2)::DOUBLE AS size
  FROM {verified_forecasts}
), scores AS (
  SELECT city, count(*) AS pairs, round(avg(miss)::DECIMAL(38, 9), 2)::DOUBLE AS bias,
         round(avg(abs(miss))::DECIMAL(38, 9), 2)::DOUBLE AS mae,
         max(size) AS worst_miss, first(weather_date ORDER BY size DESC, weather_date) AS worst_date
  FROM errors GROUP BY city
)
SELECT *, rank() OVER (ORDER BY mae DESC) AS mae_rank FROM scores
