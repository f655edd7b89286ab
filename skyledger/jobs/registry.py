"""Maintenance of the location registry, the table of cities to fetch."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.catalog import query
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.locations import merge_location_lists, parse_location_lists
from skyledger.sources.inputs import read_input
from skyledger.sources.table import Manifest, Table


def update_registry(
    registry: Table, location_lists: DataFrame, seed_df: DataFrame | None = None
) -> Manifest:
    """Merge the submitted lists into ``seed_df``, or the current registry by default, and publish the result."""
    return registry.replace(
        merge_location_lists(
            registry.read() if seed_df is None else seed_df, location_lists
        )
    )


def count_rejected_entries(location_lists: DataFrame) -> dict[str, int]:
    """Count rejected entries and rejected lists by reason."""
    return dict(
        parse_location_lists(location_lists)
        .filter("status <> 'ok'")
        .groupBy("status")
        .count()
        .collect()
    )


@query
def location_registry_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per configured city after applying all submitted additions and location updates."""
    location_lists = read_input(spark, data_dir, "location_lists")
    seed_df = read_input(spark, data_dir, "locations")
    return update_registry(
        Warehouse.temporary(spark).locations, location_lists, seed_df
    ).read()
