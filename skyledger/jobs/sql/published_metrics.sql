-- The metrics of every publication, each rebuilt in full. A prefix to the city keeps them apart meanwhile.
WITH stacked AS (
  SELECT states.* EXCLUDE (arrived_at) REPLACE (strftime(moment, '%Y-%m-%d %H:%M:%S.%f') || city AS city)
  FROM (FROM {keyed_loads} UNION ALL SELECT *, TIMESTAMP '0001-01-01' FROM {raw_table_compaction}) AS states
  JOIN {publications} ON arrived_at <= moment
  QUALIFY arrived_at = max(arrived_at) OVER (PARTITION BY moment, states.city, weather_date)
)
SELECT left(city, 26)::TIMESTAMP AS moment, * REPLACE (substr(weather_id, 27) AS weather_id, substr(city, 27) AS city)
FROM (WITH weather_daily AS (FROM stacked) FROM {daily_metrics})
