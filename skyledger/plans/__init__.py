"""Weather datasets and reports.

Each has two forms: a DataFrame transformation, which runs on warehouse tables or any other source, and a named
query taking ``(spark, data_dir)``, which applies the transformation to a directory of input tables.
"""
