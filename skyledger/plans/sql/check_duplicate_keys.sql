WITH marked AS (
  SELECT city, weather_date, ingested_at, raw AS whole_row,
         ingested_at IS NOT DISTINCT FROM max(ingested_at) OVER (PARTITION BY city, weather_date) AS is_latest
  FROM weather_daily AS raw
)
SELECT city, weather_date, count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       max(ingested_at) AS latest_ingested_at, count(DISTINCT whole_row) FILTER (is_latest) > 1 AS ambiguous
FROM marked
GROUP BY city, weather_date
HAVING count(*) > 1
