SELECT lead_days, count(*) FILTER (said_wet AND was_wet) AS hits, count(*) FILTER (was_wet AND NOT said_wet) AS misses,
       count(*) FILTER (said_wet AND NOT was_wet) AS false_alarms,
       count(*) FILTER (NOT (said_wet OR was_wet)) AS correct_dry,
       hits / nullif(hits + misses, 0) AS hit_rate, false_alarms / nullif(hits + false_alarms, 0) AS false_alarm_ratio
FROM (SELECT lead_days, forecast.precipitation_mm >= 1 AS said_wet, truth.precipitation_mm >= 1 AS was_wet
      FROM {verified_forecasts})
GROUP BY lead_days
