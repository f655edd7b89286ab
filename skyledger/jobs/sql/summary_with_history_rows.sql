-- The summary, with the versions that a first snapshot leaves per city; a failed check leaves none.
SELECT * EXCLUDE (days), if((SELECT bool_and(passed) FROM {quality_report}), days, 0) AS history_rows
FROM {city_summary} JOIN (SELECT city, count(*) AS days FROM {clean_daily} GROUP BY city) USING (city)
