WITH batch AS {net_effect_of_loads}
SELECT stored.* FROM weather_daily AS stored ANTI JOIN batch USING (city, weather_date)
UNION ALL
SELECT batch.* FROM batch LEFT JOIN weather_daily USING (city, weather_date)
