WITH earlier AS MATERIALIZED {daily_metrics}, later AS MATERIALIZED {incremental_metrics}
SELECT *, if(weather_id IN (SELECT weather_id FROM earlier), 'update', 'insert') AS change_type
FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'delete' FROM earlier ANTI JOIN later USING (weather_id)
