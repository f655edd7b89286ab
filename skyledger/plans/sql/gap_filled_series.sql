WITH days AS {clean_daily},
calendar AS (
  SELECT city, unnest(generate_series(min(weather_date), max(weather_date), INTERVAL 1 DAY))::DATE AS weather_date
  FROM days GROUP BY city
), between_days AS (
  SELECT c.city, c.weather_date, b.weather_date - a.weather_date AS span, a.temperature_mean AS first_mean,
         b.temperature_mean AS last_mean, if(span = 0, 0, (c.weather_date - a.weather_date) / span) AS share
  FROM calendar AS c
  ASOF JOIN days AS a ON a.city = c.city AND c.weather_date >= a.weather_date
  ASOF JOIN days AS b ON b.city = c.city AND c.weather_date <= b.weather_date
)
SELECT city, weather_date,
       CASE WHEN span <= 8 THEN round(((1 - share) * first_mean + share * last_mean)::DECIMAL(38, 9), 2)::DOUBLE
       END AS temperature_mean,
       CASE WHEN span = 0 THEN 'given' WHEN span <= 8 THEN 'interpolated' ELSE 'missing' END AS origin
FROM between_days
