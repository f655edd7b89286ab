"""Reports on ingested API responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, create_map, lit

from skyledger.catalog import query
from skyledger.sources.inputs import read_input
from skyledger.sources.payloads import decode, flatten, is_loadable

# Required unit for each variable. Values are loaded as is, with no unit conversion.
ACCEPTED_UNITS = {
    "temperature_2m_max": "°C",
    "temperature_2m_min": "°C",
    "temperature_2m_mean": "°C",
    "precipitation_sum": "mm",
    "precipitation_hours": "h",
    "wind_speed_10m_max": "km/h",
}


def decode_unique_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate responses by ``response_id`` and decode them."""
    return decode(responses.dropDuplicates(["response_id"]))


def find_unit_mismatches(responses: DataFrame) -> DataFrame:
    """Find unexpected units in loadable responses, with response and city counts and the time first seen."""
    id_columns = ["response_id", "city", "ingested_at"]
    declared_units = (
        decode(responses).filter(is_loadable()).select(*id_columns, "payload.units.*")
    )
    accepted_units = create_map(
        *[lit(text) for pair in ACCEPTED_UNITS.items() for text in pair]
    )
    return (
        declared_units.unpivot(id_columns, None, "variable", "unit")
        .filter(col("unit") != accepted_units[col("variable")])
        .groupBy("variable", "unit")
        .agg(
            count_distinct("response_id").alias("responses"),
            count_distinct("city").alias("cities"),
            F.min("ingested_at").alias("first_seen_at"),
        )
    )


@query
def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten loadable responses into typed daily rows, flagging forecasts by the city's local date."""
    return flatten(
        decode_unique_responses(read_input(spark, data_dir, "api_responses"))
    )


@query
def check_accepted_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unexpected units that would be loaded without conversion. An empty result means the check passes."""
    return find_unit_mismatches(read_input(spark, data_dir, "api_responses"))
