WITH declared AS (
  SELECT response_id, city, ingested_at, document,
         unnest(['temperature_2m_max', 'temperature_2m_min', 'temperature_2m_mean',
                 'precipitation_sum', 'precipitation_hours', 'wind_speed_10m_max']) AS variable,
         unnest(['°C', '°C', '°C', 'mm', 'h', 'km/h']) AS accepted
  FROM {decoded_responses} WHERE status = 'ok'
)
SELECT variable, json_extract_string(document, '$.daily_units.' || variable) AS unit, count(*) AS responses,
       count(DISTINCT city) AS cities, min(ingested_at) AS first_seen_at
FROM declared
WHERE json_type(document, '$.daily_units.' || variable) = 'VARCHAR' AND unit <> accepted
GROUP BY ALL
