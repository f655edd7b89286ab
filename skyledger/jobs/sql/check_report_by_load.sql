SELECT moment AS arrived_at, dataset, check_name, count(weather_id) AS failures, count(weather_id) = 0 AS passed,
       sum(count(weather_id)) OVER (PARTITION BY moment) > 0 AS history_blocked
FROM (SELECT moment, dataset, check_name FROM {publications}, {quality_report} WHERE published_at IS NOT NULL)
LEFT JOIN {published_violations} USING (moment, dataset, check_name)
GROUP BY moment, dataset, check_name
