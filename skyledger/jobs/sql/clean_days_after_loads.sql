WITH merged AS {raw_upsert}
FROM (WITH weather_daily AS (FROM merged) FROM {clean_daily})
