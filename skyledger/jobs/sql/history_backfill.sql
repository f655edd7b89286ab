WITH sightings AS (FROM {clean_loads} WHERE temperature_mean IS NOT NULL)
FROM {versions_of_sightings}
