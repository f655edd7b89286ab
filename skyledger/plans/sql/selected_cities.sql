SELECT DISTINCT filter_id, unnest(cities) AS city, viewed_at,
       ifnull(start_date, '-infinity') AS first_date, ifnull(end_date, 'infinity') AS last_date
FROM dashboard_filters
