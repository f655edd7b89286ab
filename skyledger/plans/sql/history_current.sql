SELECT * EXCLUDE (scd_id, updated_at, valid_to), count(*) OVER (PARTITION BY weather_id) AS versions
FROM {history_backfill}
QUALIFY valid_to IS NULL
