WITH failed AS (SELECT dataset FROM {quality_report} WHERE NOT passed),
sizes AS (
  SELECT 'staging' AS dataset, count(*) AS row_count, count(DISTINCT city) AS city_count FROM {clean_daily}
  UNION ALL SELECT 'metrics', count(*), count(DISTINCT city) FROM {daily_metrics}
  UNION ALL SELECT 'summary', count(*), count(DISTINCT city) FROM {city_summary}
  UNION ALL SELECT 'history', count(*), count(DISTINCT city) FROM {clean_daily} WHERE NOT EXISTS (FROM failed)
)
SELECT *, (SELECT count(*) FROM failed WHERE failed.dataset = sizes.dataset)::INT AS failed_checks,
       dataset <> 'history' OR NOT EXISTS (FROM failed) AS published
FROM sizes
