"""Scratch storage that survives executor failures."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from skyledger.sources.files import HadoopDirectory


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    sc = spark.sparkContext
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        base_dir = tempfile.gettempdir()
    return HadoopDirectory(spark, base_dir).temporary_child(f"skyledger-{label}")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back.

    This truncates the lineage, freezes non-deterministic columns and gives the optimizer accurate size statistics.
    """
    path = f"{create_scratch_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
