-- Every version as new, beside the version that it closed as old.
WITH history AS {history_backfill}
SELECT new, if(old.weather_id IS NULL, NULL, old) AS old
FROM history AS new LEFT JOIN history AS old ON old.weather_id = new.weather_id AND old.valid_to = new.valid_from
