SELECT weather_id, precipitation_mm, rainfall_7d_mm, dry_spell_length_days
FROM {daily_metrics}
WHERE NOT (precipitation_mm >= 0 AND dry_spell_length_days >= 0 AND rainfall_7d_mm >= precipitation_mm - 0.01)
