"""Dashboard filters: a list of cities and a date range, where a null bound means unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_distinct, explode

from skyledger.operators.prefilter import prefilter
from skyledger.operators.spread_join import prefilter_by_range, sharded_range_join

_DATE_RANGE = ("weather_date", "start_date", "end_date")


def explode_selected_cities(filters: DataFrame) -> DataFrame:
    """Explode each filter into one row per distinct non-null city."""
    return (
        filters.withColumn("city", explode(array_distinct("cities")))
        .drop("cities")
        .dropna(subset="city")
    )


def prefilter_selected_cities(df: DataFrame, filters: DataFrame) -> DataFrame:
    """Prefilter to the selected cities without a shuffle. The result may include non-matching rows."""
    return prefilter(df, explode_selected_cities(filters), "city")


def prefilter_selected_days(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Prefilter to the selected cities and dates without a shuffle. The result may include non-matching rows."""
    return prefilter_by_range(
        daily, explode_selected_cities(filters), "city", _DATE_RANGE
    )


def select_days(daily: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each filter to ``daily`` on city and date range, sharding the join to handle skew from popular cities."""
    return sharded_range_join(
        explode_selected_cities(filters), daily, "city", between=_DATE_RANGE
    )
