"""The six input tables, read with their declared schemas from ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, xxhash64

from skyledger import schemas
from skyledger.sources.files import HadoopDirectory

INPUT_SCHEMAS = {
    "weather_daily": schemas.RAW,
    "weather_loads": schemas.LOADS,
    "api_responses": schemas.RESPONSES,
    "locations": schemas.LOCATIONS,
    "location_lists": schemas.LOCATION_LISTS,
    "dashboard_filters": schemas.DASHBOARD_FILTERS,
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_location_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each JSON file as one location list, using its modification time as ``submitted_at``."""
    modified_at = convert_timezone(
        None, lit("UTC"), col("_metadata.file_modification_time")
    )
    return spark.read.text(path, wholetext=True).select(
        xxhash64("_metadata.file_path").alias("list_id"),
        modified_at.alias("submitted_at"),
        col("value").alias("body"),
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, f"{data_dir}/{name}.parquet", INPUT_SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files, oldest first. ``path`` may be a directory, a glob pattern or a single file."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and not HadoopDirectory(spark, path).exists():
        # The streaming file source rejects a single file path but accepts a glob that matches only that file.
        path = path.removesuffix("t") + "[t]"
    # By default the source ignores files more than a week older than the newest one.
    return reader.option("maxFileAge", "36500d").parquet(path)
