SELECT weather_id, temperature_min, temperature_max FROM {clean_daily} WHERE temperature_min > temperature_max
