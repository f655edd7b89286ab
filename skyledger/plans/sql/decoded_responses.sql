WITH parsed AS (
  SELECT *, CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body::JSON, NULL) END AS document
  FROM (SELECT DISTINCT * FROM api_responses)
), arrays AS (
  SELECT *, document ->> '$.daily.time[*]' AS dates, document ->> '$.utc_offset_seconds' AS utc_offset,
         [document ->> '$.daily.temperature_2m_max[*]', document ->> '$.daily.temperature_2m_min[*]',
          document ->> '$.daily.temperature_2m_mean[*]', document ->> '$.daily.precipitation_sum[*]',
          document ->> '$.daily.precipitation_hours[*]', document ->> '$.daily.wind_speed_10m_max[*]'] AS measures
  FROM parsed
)
SELECT *, CASE
  WHEN ifnull(http_status, 400) >= 400 THEN 'http_error'
  WHEN city IS NULL THEN 'no_city'
  WHEN document IS NULL THEN 'bad_json'
  WHEN json_type(document, '$.daily.time') IS DISTINCT FROM 'ARRAY' THEN 'no_daily'
  WHEN list_min([len(measure) FOR measure IN measures]) < len(dates) THEN 'short_array'
  WHEN len([day FOR day IN dates IF regexp_full_match(day, '\d\d\d\d-\d\d?-\d\d?') AND year(try_cast(day AS DATE)) > 0])
       < len(dates) THEN 'bad_date'
  WHEN len([number FOR number IN flatten([measure[:len(dates)] FOR measure IN measures]) || [utc_offset]
            IF number IS NOT NULL AND isfinite(try_cast(number AS DOUBLE)) IS NOT TRUE]) > 0 THEN 'bad_value'
  ELSE 'ok' END AS status
FROM arrays
