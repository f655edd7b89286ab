WITH sightings AS (
  SELECT *, TIMESTAMP '2026-07-01' AS seen_at FROM {clean_daily}
  UNION ALL
  SELECT *, TIMESTAMP '2026-08-01' FROM {clean_days_after_loads}
)
FROM {versions_of_sightings}
