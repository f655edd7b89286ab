-- The moments at which the tables are published. That of the first state, before any load, is in the year 1.
SELECT moment, nullif(moment, '0001-01-01') AS published_at, lead(moment) OVER (ORDER BY moment) AS replaced_at,
       row_number() OVER (ORDER BY moment) AS turn
FROM (SELECT arrived_at AS moment FROM weather_loads UNION SELECT TIMESTAMP '0001-01-01')
