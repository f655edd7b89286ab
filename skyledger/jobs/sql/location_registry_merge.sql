WITH base AS (
  SELECT DISTINCT ON (city) * FROM locations WHERE city IS NOT NULL
  ORDER BY city, latitude DESC, longitude DESC, region_name DESC
), sent AS (
  SELECT DISTINCT ON (city) city, latitude, longitude
  FROM {location_list_parse} JOIN location_lists USING (list_id) WHERE status = 'ok'
  ORDER BY city, submitted_at DESC, list_id DESC, entry_index DESC
)
SELECT ifnull(sent.city, base.city) AS city, ifnull(sent.latitude, base.latitude) AS latitude,
       ifnull(sent.longitude, base.longitude) AS longitude, region_name,
       CASE WHEN base.city IS NULL THEN 'added'
            WHEN sent.city IS NULL OR (sent.latitude = base.latitude AND sent.longitude = base.longitude) THEN 'kept'
            ELSE 'moved' END AS action
FROM base FULL JOIN sent ON base.city = sent.city
