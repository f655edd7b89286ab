-- Reads a relation called sightings: the clean columns followed by the time of the sighting, seen_at.
WITH compared AS (
  SELECT *,
         (temperature_max, temperature_min, temperature_mean, precipitation_mm, wind_speed_max_kmh, is_forecast)
           AS state
  FROM sightings
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY weather_id ORDER BY seen_at)
)
SELECT * EXCLUDE (seen_at, state), concat(weather_id, '|', seen_at) AS scd_id, seen_at AS updated_at,
       seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY weather_id ORDER BY seen_at) AS valid_to
FROM compared
