-- By brute force over all pairs, from the straight chord between the two points.
WITH cities AS (
  SELECT DISTINCT ON (city) city,
         [cos(radians(latitude)) * cos(radians(longitude)), cos(radians(latitude)) * sin(radians(longitude)),
          sin(radians(latitude))] AS point
  FROM locations WHERE city IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
  ORDER BY city, latitude DESC, longitude DESC
), pairs AS (
  SELECT a.city, b.city AS neighbour,
         round(2 * 6371000 * asin(least(list_distance(a.point, b.point) / 2, 1)))::BIGINT AS distance_m
  FROM cities AS a JOIN cities AS b ON a.city <> b.city
)
SELECT city, row_number() OVER (PARTITION BY city ORDER BY distance_m, neighbour)::INT AS place, neighbour, distance_m
FROM pairs
WHERE distance_m <= 50000
QUALIFY place <= 3
