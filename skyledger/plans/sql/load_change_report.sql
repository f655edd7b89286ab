WITH sizes AS (
  SELECT seen_at AS arrived_at, count(*) AS keys, count(temperature_mean) AS usable FROM {clean_loads} GROUP BY ALL
), openings AS (
  SELECT arrived_at, keys, usable, new, old, old IS NOT NULL AS changed
  FROM sizes LEFT JOIN {version_steps} ON new.valid_from = arrived_at
)
SELECT arrived_at, keys - usable AS unusable_keys, count(new) - count(old) AS new_keys, count(old) AS changed_keys,
       usable - count(new) AS unchanged_keys,
       count(*) FILTER (changed AND (new.temperature_max, new.temperature_min, new.temperature_mean)
         IS DISTINCT FROM (old.temperature_max, old.temperature_min, old.temperature_mean)) AS temperature_changes,
       count(*) FILTER (changed AND new.precipitation_mm <> old.precipitation_mm) AS rain_changes,
       count(*) FILTER (changed AND new.wind_speed_max_kmh IS DISTINCT FROM old.wind_speed_max_kmh) AS wind_changes,
       count(*) FILTER (changed AND new.is_forecast <> old.is_forecast) AS flag_changes
FROM openings
GROUP BY arrived_at, keys, usable
