"""The manually maintained city list: submitted updates, validation, API requests and nearest neighbours."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_list,
    get,
    inline,
    isnotnull,
    isnull,
    java_method,
    lit,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from skyledger.catalog import query
from skyledger.functions.geo import is_valid_coordinate
from skyledger.functions.strict_json import json_number, json_string, parse_objects
from skyledger.operators.nearest_places import nearest_places
from skyledger.operators.top_rows import max_row_per_key, top_n_per_key
from skyledger.sources.inputs import read_input
from skyledger.sources.service import LOCATION_COLUMNS, Horizon, build_requests

NEIGHBOUR_COUNT = 3
NEIGHBOUR_RADIUS_M = 50_000


def parse_location_lists(location_lists: DataFrame) -> DataFrame:
    """Parse each submitted JSON list into one row per entry, with a validation ``status``.

    A body that is not a JSON array produces a single row with index -1.
    """
    parsed = location_lists.withColumn(
        "entries", parse_objects(col("body"), LOCATION_COLUMNS)
    )
    exploded_entry = posexplode(coalesce("entries", array(lit(None)))).alias(
        "index", "entry"
    )
    entries = parsed.withColumn("bad_list", isnull("entries")).select(
        "*", exploded_entry
    )
    typed = entries.select(
        "list_id",
        "submitted_at",
        when(col("bad_list"), -1).otherwise(col("index")).alias("entry_index"),
        json_string(col("entry.city")).alias("city"),
        json_number(col("entry.latitude")).alias("latitude"),
        json_number(col("entry.longitude")).alias("longitude"),
    )
    status = (
        when(col("entry_index") < 0, "bad_list")
        .when(isnull("city"), "no_city")
        .when(
            ~is_valid_coordinate(col("latitude"), col("longitude")), "bad_coordinates"
        )
        .otherwise("ok")
    )
    return typed.withColumn("status", status)


def merge_location_lists(locations: DataFrame, location_lists: DataFrame) -> DataFrame:
    """Upsert each city's latest valid submission and return one row per city with the resulting ``action``."""
    coordinates = struct("latitude", "longitude")
    configured = max_row_per_key(
        locations.dropna(subset="city"),
        ["city"],
        ["latitude", "longitude", "region_name"],
    )
    valid_entries = parse_location_lists(location_lists).filter("status = 'ok'")
    submitted = max_row_per_key(
        valid_entries, ["city"], ["submitted_at", "list_id", "entry_index"]
    )

    old, new = col("old"), col("new")
    return (
        configured.select("city", coordinates.alias("old"), "region_name")
        .join(submitted.select("city", coordinates.alias("new")), "city", "full")
        .select(
            "city",
            coalesce(new, old)["latitude"].alias("latitude"),
            coalesce(new, old)["longitude"].alias("longitude"),
            "region_name",
            when(old.isNull(), "added")
            .when(new != old, "moved")
            .otherwise("kept")
            .alias("action"),
        )
    )


def audit_locations(locations: DataFrame) -> DataFrame:
    """Return one row per distinct location and ``problem`` found. An empty result means the audit passes.

    For ``shared_site`` and ``lookalike_name``, ``other_city`` is the first conflicting city in alphabetical order.
    """
    has_valid_coords = is_valid_coordinate(col("latitude"), col("longitude"))
    entries = (
        locations.groupBy(*LOCATION_COLUMNS)
        .agg(F.count("*").alias("listed_rows"))
        .withColumns(
            {
                "site": when(
                    has_valid_coords & isnotnull("city"),
                    struct("latitude", "longitude"),
                ),
                "plain_name": _normalise_city_name(col("city")),
            }
        )
    )
    audited = entries.join(
        entries.groupBy("city").agg(F.count("*").alias("sites")), "city", "left"
    )
    for match_key in ("site", "plain_name"):
        first_two = top_n_per_key(
            entries.select(match_key, "city").dropna().distinct(),
            [match_key],
            ["city"],
            2,
        )
        cities_by_key = first_two.groupBy(match_key).agg(
            sort_array(collect_list("city")).alias("names")
        )
        other_city = get(array_remove("names", col("city")), 0)
        audited = audited.join(
            cities_by_key.filter(size("names") > 1), match_key, "left"
        )
        audited = audited.withColumn(f"same_{match_key}", other_city).drop("names")

    checks = {
        "no_city": (isnull("city"), lit(None)),
        "bad_coordinates": (~has_valid_coords, lit(None)),
        "repeated": (col("listed_rows") > 1, lit(None)),
        "several_sites": (col("sites") > 1, lit(None)),
        "shared_site": (isnotnull("same_site"), col("same_site")),
        "lookalike_name": (isnotnull("same_plain_name"), col("same_plain_name")),
    }
    check_results = [
        struct(
            lit(name).alias("problem"),
            failed.alias("applies"),
            other_city.cast("string").alias("other_city"),
        )
        for name, (failed, other_city) in checks.items()
    ]
    violations = audited.select("*", inline(array(*check_results))).filter("applies")
    return violations.select(*LOCATION_COLUMNS, "problem", "listed_rows", "other_city")


def _normalise_city_name(city: Column) -> Column:
    # Spark has no Unicode normalisation function, but it bundles the ICU library, whose "compose" returns NFC.
    composed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trim(city), lit(False)
    )
    return when(city.isNotNull(), lower(composed))


def find_neighbours(
    locations: DataFrame,
    count: int = NEIGHBOUR_COUNT,
    radius_m: int = NEIGHBOUR_RADIUS_M,
) -> DataFrame:
    """Find each city's nearest neighbours. A city with several valid positions uses the northernmost."""
    valid = locations.filter(
        isnotnull("city") & is_valid_coordinate(col("latitude"), col("longitude"))
    )
    return nearest_places(
        max_row_per_key(valid, ["city"], ["latitude", "longitude"]),
        "city",
        count,
        radius_m,
    )


@query
def location_list_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all submitted location lists into typed entries."""
    return parse_location_lists(read_input(spark, data_dir, "location_lists")).drop(
        "submitted_at"
    )


@query
def location_requests(
    spark: SparkSession, data_dir: str, horizon: Horizon = Horizon()
) -> DataFrame:
    """Build the request parameters for every configured location."""
    return build_requests(read_input(spark, data_dir, "locations"), horizon)


@query
def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find configured locations that would fail a fetch, collide in the upsert or load one place under two names."""
    return audit_locations(read_input(spark, data_dir, "locations"))


@query
def nearest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each configured city's three nearest cities within 50 km."""
    return find_neighbours(read_input(spark, data_dir, "locations"))
