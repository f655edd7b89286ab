"""Column expressions that are not built into Spark: rounding, dates, distances and strict JSON parsing."""
