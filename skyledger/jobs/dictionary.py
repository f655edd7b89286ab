"""Build the data dictionary from the published datasets and their schema metadata."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull, lit
from pyspark.sql.types import StructType

from skyledger.catalog import query
from skyledger.descriptions import COLUMN_COMMENT, TABLE_COMMENT
from skyledger.jobs.load import create_seeded_warehouse
from skyledger.jobs.refresh import refresh_metrics, refresh_summary
from skyledger.jobs.snapshot import take_snapshot
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.quality import SUITE
from skyledger.plans.staging import publish_staging
from skyledger.sources.table import create_local_df

_DICTIONARY_SCHEMA = """
    dataset STRING, column_name STRING, position INT, column_type STRING, checks STRING,
    table_description STRING, description STRING"""


def read_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per column of the five datasets, with its position, type, checks, null count and description."""
    staging = publish_staging(warehouse.raw.read())
    manifests = {
        name: getattr(warehouse, name).current()
        for name in ("raw", "metrics", "summary", "history")
    }
    datasets = {
        name: (manifest.read(), manifest.schema) for name, manifest in manifests.items()
    }
    datasets["staging"] = (staging, staging.schema)

    entries = [
        entry
        for name, (_, schema) in datasets.items()
        for entry in _entries(name, schema)
    ]
    null_counts = reduce(
        DataFrame.union, (_count_nulls(name, df) for name, (df, _) in datasets.items())
    )
    dictionary_df = create_local_df(warehouse.spark, entries, _DICTIONARY_SCHEMA)
    return dictionary_df.join(null_counts, ["dataset", "column_name"]).select(
        *dictionary_df.columns[:5], "row_count", "null_rows", *dictionary_df.columns[5:]
    )


def _entries(dataset: str, schema: StructType) -> list[dict]:
    checks = SUITE.get(dataset, [])
    return [
        {
            "dataset": dataset,
            "column_name": field.name,
            "position": position,
            "column_type": field.dataType.simpleString(),
            "checks": ",".join(
                sorted(check.name for check in checks if check.column == field.name)
            )
            or None,
            "table_description": field.metadata.get(TABLE_COMMENT),
            "description": field.metadata.get(COLUMN_COMMENT),
        }
        for position, field in enumerate(schema, 1)
    ]


def _count_nulls(dataset: str, df: DataFrame) -> DataFrame:
    null_count_exprs = [count_if(isnull(name)).alias(name) for name in df.columns]
    counts = df.agg(count("*").alias("row_count"), *null_count_exprs)
    return counts.unpivot("row_count", None, "column_name", "null_rows").withColumn(
        "dataset", lit(dataset)
    )


@query
def data_dictionary_job(
    spark: SparkSession, data_dir: str, at: datetime = datetime(2026, 7, 1)
) -> DataFrame:
    """Publish all five datasets, bypassing data quality checks, and return their data dictionary."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    raw = warehouse.raw.current()
    refresh_metrics(warehouse, raw)
    refresh_summary(warehouse, raw)
    take_snapshot(warehouse.history, publish_staging(raw.read()), at)
    return read_dictionary(warehouse)
