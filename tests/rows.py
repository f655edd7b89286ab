"""Builders for test input rows. All cities, readings and responses are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.inputs import INPUT_SCHEMAS
from skyledger.sources.payloads import VARIABLE_TO_COLUMN


def nth_day(day: int) -> date:
    """Return the date for a 1-based day of the year in 2026."""
    return date(2025, 12, 31) + timedelta(days=day)


def at(day: int, hour: int = 6) -> datetime:
    return datetime(2025, 12, 31, hour) + timedelta(days=day)


def raw_row(
    day: int,
    mean: float | None = 10.0,
    rain: float | None = 0.0,
    city: str | None = "A",
    **overrides,
) -> dict:
    defaults = {
        "latitude": 1.0,
        "longitude": 2.0,
        "is_forecast": False,
        "ingested_at": at(1),
    }
    values = {
        "city": city,
        "weather_date": nth_day(day),
        "temperature_mean": mean,
        "precipitation_sum": rain,
    }
    return defaults | values | overrides


def load(arrival_day: int, *rows: dict) -> list[dict]:
    return [row | {"arrived_at": at(arrival_day, 7)} for row in rows]


def body(days: list, offset=0, **overrides) -> str:
    """Build a JSON response body for the given dates. Unspecified variables default to 1.0."""
    daily = {"time": [str(day) if isinstance(day, date) else day for day in days]}
    daily |= {
        variable: [1.0] * len(days) for variable in VARIABLE_TO_COLUMN
    } | overrides
    return json.dumps({"utc_offset_seconds": offset, "daily": daily})


def response_row(
    response_id: int,
    response_body: str | None,
    run: int = 1,
    city: str | None = "A",
    status: int | None = 200,
) -> dict:
    location = {"city": city, "latitude": 1.0, "longitude": 2.0}
    return location | {
        "response_id": response_id,
        "ingested_at": at(run),
        "http_status": status,
        "body": response_body,
    }


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(rows: list[dict], schema: str = schemas.RAW) -> DataFrame:
    return SparkSession.active().createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_inputs(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Unspecified tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
