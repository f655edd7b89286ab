"""Brute-force reference implementations of the library's distributed computations."""

from collections.abc import Hashable, Iterable

import pandas as pd

from skyledger.catalog import read_sql_definition
from tests.compare import connect_duckdb


def find_components(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, frozenset([src])) | component_by_node.get(
            dst, frozenset([dst])
        )
        component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def run_reference_sql(name: str, data_dir: str, clause: str = "") -> pd.DataFrame:
    """Run the named SQL definition in DuckDB with an optional trailing clause."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(f"FROM ({read_sql_definition(name)}) {clause}").df()


def observed_days(data_dir: str) -> pd.DataFrame:
    return run_reference_sql(
        "clean_daily", data_dir, "WHERE NOT is_forecast ORDER BY city, weather_date"
    )
