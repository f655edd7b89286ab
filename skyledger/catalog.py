"""The named queries and their plain SQL definitions.

A definition states a query's result in DuckDB's dialect, for reading and for checking. It lies in the ``sql`` folder of
the package that holds the query and reads the input tables by name; ``{other}`` stands for the result of the definition
called ``other``.
"""

import importlib
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_ROOT = Path(__file__).parent
_PACKAGES = ("jobs", "models", "plans", "streaming")
_SQL_FILES = {
    path.stem: path
    for package in _PACKAGES
    for path in _ROOT.glob(f"{package}/sql/*.sql")
}
_QUERIES: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Mark a function of a session and a folder of input tables as a query that can be run by name."""
    _QUERIES[function.__name__] = function
    return function


def named_queries() -> dict[str, Query]:
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_ROOT / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_QUERIES.items()))


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def read_sql_definition(name: str) -> str:
    """The self-contained SQL statement that defines the named result."""
    text = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda used: f"(\n{read_sql_definition(used[1])})", text
    )
