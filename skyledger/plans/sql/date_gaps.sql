WITH days AS {clean_daily}
SELECT a.city, a.weather_date + 1 AS gap_start, b.weather_date - 1 AS gap_end,
       (b.weather_date - a.weather_date - 1)::INT AS missing_days,
       greatest(a.precipitation_mm, b.precipitation_mm) < 1 AS inside_dry_spell
FROM days AS a ASOF JOIN days AS b ON a.city = b.city AND a.weather_date < b.weather_date
WHERE missing_days > 0
