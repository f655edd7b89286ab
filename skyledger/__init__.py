"""Load, clean, validate and analyse daily weather per city on Apache Spark."""
