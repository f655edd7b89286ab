WITH filled AS (
  SELECT arrived_at, count(*) AS row_count, count(COLUMNS(* EXCLUDE (arrived_at)))
  FROM weather_loads GROUP BY arrived_at
)
SELECT arrived_at, column_name, row_count, row_count - present AS null_rows, null_rows / row_count AS null_share,
       column_name IN ('city', 'weather_date') AS required, NOT (required AND null_rows > 0) AS passed
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (arrived_at, row_count)) INTO NAME column_name VALUE present)
