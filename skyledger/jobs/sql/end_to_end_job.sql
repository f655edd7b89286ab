WITH ingested AS {daily_ingest_job}
FROM (WITH weather_daily AS (FROM ingested) FROM {summary_with_history_rows})
