WITH observed AS (FROM {clean_daily} WHERE is_forecast = false)
SELECT own.city, own.weather_date, own.temperature_mean, count(*)::INT AS neighbours,
       round(median(other.temperature_mean)::DECIMAL(38, 9), 2)::DOUBLE AS neighbour_median,
       round((own.temperature_mean - median(other.temperature_mean))::DECIMAL(38, 9), 2)::DOUBLE AS difference
FROM observed AS own JOIN {nearest_cities} AS near ON near.city = own.city
JOIN observed AS other ON other.city = near.neighbour AND other.weather_date = own.weather_date
GROUP BY own.city, own.weather_date, own.temperature_mean
HAVING neighbours >= 2 AND abs(difference) >= 10
