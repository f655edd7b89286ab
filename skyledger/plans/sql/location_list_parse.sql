WITH lists AS (
  SELECT list_id, CASE WHEN json_valid(body) THEN if(json_type(body) = 'ARRAY', body::JSON, NULL) END AS document
  FROM location_lists
), entries AS (
  SELECT list_id, unnest(range(json_array_length(document)::BIGINT)) AS i,
         unnest(json_extract(document, '$[*]')) AS entry
  FROM lists
), typed AS (
  SELECT list_id, i::INT AS entry_index,
         if(json_type(entry, '$.city') = 'VARCHAR', entry ->> '$.city', NULL) AS city,
         try_cast(json_extract(entry, '$.latitude')::VARCHAR AS DOUBLE) AS latitude,
         try_cast(json_extract(entry, '$.longitude')::VARCHAR AS DOUBLE) AS longitude
  FROM entries
)
SELECT *, CASE WHEN city IS NULL THEN 'no_city'
               WHEN abs(latitude) <= 90 AND abs(longitude) <= 180 THEN 'ok'
               ELSE 'bad_coordinates' END AS status
FROM typed
UNION ALL
SELECT list_id, -1, NULL, NULL, NULL, 'bad_list' FROM lists WHERE document IS NULL
