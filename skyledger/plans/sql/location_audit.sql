WITH entries AS (
  SELECT city, latitude, longitude, count(*) AS listed_rows,
         ifnull(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS placed,
         lower(nfc_normalize(trim(city, ' '))) AS plain_name
  FROM locations GROUP BY city, latitude, longitude
), judged AS (
  SELECT *, (SELECT count(*) FROM entries o WHERE o.city = e.city) AS sites,
         (SELECT min(o.city) FROM entries o
          WHERE o.city <> e.city AND e.placed AND o.latitude = e.latitude AND o.longitude = e.longitude) AS same_site,
         (SELECT min(o.city) FROM entries o WHERE o.city <> e.city AND o.plain_name = e.plain_name) AS same_name
  FROM entries e
)
SELECT city, latitude, longitude, problem, listed_rows, other_city
FROM judged, LATERAL (VALUES ('no_city', city IS NULL, NULL), ('bad_coordinates', NOT placed, NULL),
                             ('repeated', listed_rows > 1, NULL), ('several_sites', sites > 1, NULL),
                             ('shared_site', same_site IS NOT NULL, same_site),
                             ('lookalike_name', same_name IS NOT NULL, same_name)) AS v(problem, applies, other_city)
WHERE applies
