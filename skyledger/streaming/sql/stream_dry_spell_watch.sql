WITH days AS (
  FROM {daily_metrics}
  QUALIFY weather_date <= max(weather_date) FILTER (NOT is_forecast) OVER (PARTITION BY city)
)
SELECT city, max(weather_date) AS latest_observed_date, max(weather_date) FILTER (is_dry_day = 0) AS last_wet_date,
       arg_max(dry_spell_length_days, weather_date) AS current_dry_spell_days,
       if(current_dry_spell_days > 0, max(weather_date) FILTER (dry_spell_length_days = 1), NULL) AS spell_start_date
FROM days
GROUP BY city
