WITH sites AS (
  SELECT DISTINCT ON (city, arrived_at) city, arrived_at, latitude, longitude,
         [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
          sin(radians(latitude))] AS point
  FROM weather_loads WHERE city IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
  ORDER BY city, arrived_at, ingested_at DESC, latitude DESC, longitude DESC
)
SELECT city, arrived_at, lag(latitude) OVER loads AS from_latitude, lag(longitude) OVER loads AS from_longitude,
       latitude, longitude,
       round(2 * 6371000 * asin(least(list_distance(point, lag(point, 1, point) OVER loads) / 2, 1)))::BIGINT
         AS distance_m
FROM sites
WINDOW loads AS (PARTITION BY city ORDER BY arrived_at)
QUALIFY distance_m >= 1000
