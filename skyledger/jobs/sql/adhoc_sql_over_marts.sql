WITH merged AS {raw_upsert}
FROM (
  WITH weather_daily AS (FROM merged),
  stored AS (SELECT city, count(*) AS raw_rows FROM weather_daily GROUP BY city),
  measured AS (
    SELECT city, count(*) AS clean_days, max(rainfall_7d_mm) AS wettest_week_mm FROM {daily_metrics} GROUP BY city
  )
  SELECT city, latest_observed_date, latest_temp_anomaly_label, current_dry_spell_days,
         wettest_week_mm, raw_rows, clean_days, history_rows
  FROM {summary_with_history_rows} JOIN stored USING (city) JOIN measured USING (city)
)
