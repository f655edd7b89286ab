SELECT filter_id, city, weather_date, metric, data_type, value
FROM (UNPIVOT {selected_metrics}
      ON temperature_mean, temp_ma_3d, temp_ma_7d, temp_ma_30d, temp_anomaly, rainfall_7d_mm, rainfall_30d_mm,
         dry_spell_length_days
      INTO NAME metric VALUE value)
