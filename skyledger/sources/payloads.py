"""Parse, validate and flatten weather API responses into daily rows using only native Spark expressions.

A valid body looks like ``{"utc_offset_seconds": 3600, "daily": {"time": [...], "temperature_2m_max": [...], ...}}``,
with one array per variable, aligned by index with ``time``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from skyledger.functions.dates import seconds_between
from skyledger.functions.strict_json import json_string, parse_strict, parse_lenient

# Maps each daily API variable to its column in the raw table.
VARIABLE_TO_COLUMN = {
    "temperature_2m_max": "temperature_max",
    "temperature_2m_min": "temperature_min",
    "temperature_2m_mean": "temperature_mean",
    "precipitation_sum": "precipitation_sum",
    "precipitation_hours": "precipitation_hours",
    "wind_speed_10m_max": "wind_speed_max",
}

MIN_HTTP_ERROR_STATUS = 400

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_NUMBER_PATTERN = r"\A\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*\z"


def decode(responses: DataFrame) -> DataFrame:
    """Add each response's ``status`` and its ``payload``: ``dates``, one array per variable, offset and ``units``.

    The status is ``ok`` or the first validation failure. ``body`` is retained only for responses that are not ``ok``,
    which reduces the size of downstream shuffles.
    """
    body = col("body")
    parsed = responses.withColumn(
        "exact", parse_strict(body, _body_schema("DOUBLE"))
    ).withColumn(
        "loose", when(isnull("exact"), parse_lenient(body, _body_schema("STRING")))
    )
    payload = when(
        isnotnull("exact"), _parse_payload(col("exact"), as_text=False)
    ).when(isnotnull("loose"), _parse_payload(col("loose"), as_text=True))
    # The explode blocks predicate pushdown, which would otherwise re-parse the body for each downstream filter.
    decoded = parsed.select(
        *responses.columns, explode(array(payload)).alias("payload")
    )
    return decoded.withColumn("status", _response_status()).withColumn(
        "body", when(~is_loadable(), body)
    )


def is_loadable() -> Column:
    return col("status") == "ok"


def flatten(decoded: DataFrame) -> DataFrame:
    """Explode each loadable response into one raw row per day, with leading ``response_id`` and ``day_index`` columns.

    A day is a forecast if it had not yet begun in the city's local time zone when the run started.
    """
    daily_df = decoded.filter(is_loadable()).select(
        "*", posexplode("payload.dates").alias("day_index", "weather_date")
    )
    seconds_to_utc_midnight = seconds_between(
        col("ingested_at"), col("weather_date").cast("timestamp_ntz")
    )
    return daily_df.select(
        "response_id",
        "day_index",
        "city",
        "latitude",
        "longitude",
        "weather_date",
        *[
            get(f"payload.{variable}", "day_index").alias(column)
            for variable, column in VARIABLE_TO_COLUMN.items()
        ],
        (seconds_to_utc_midnight > col("payload.utc_offset_seconds")).alias(
            "is_forecast"
        ),
        "ingested_at",
    )


def _body_schema(number: str) -> str:
    array_fields = ", ".join(
        f"{variable}: ARRAY<{number}>" for variable in VARIABLE_TO_COLUMN
    )
    unit_fields = ", ".join(f"{variable}: VARIANT" for variable in VARIABLE_TO_COLUMN)
    daily_type = f"STRUCT<time: ARRAY<STRING>, {array_fields}>"
    return f"utc_offset_seconds: {number}, daily: {daily_type}, daily_units: STRUCT<{unit_fields}>"


def _parse_payload(document: Column, as_text: bool) -> Column:
    """Build the payload struct from a parsed document. Invalid dates become null and invalid numbers become NaN."""
    daily = document["daily"]
    offset = document["utc_offset_seconds"]
    return struct(
        transform(
            daily["time"],
            lambda text: when(text.rlike(_DATE_PATTERN), text.try_cast("date")),
        ).alias("dates"),
        *[
            (transform(daily[name], _parse_number) if as_text else daily[name]).alias(
                name
            )
            for name in VARIABLE_TO_COLUMN
        ],
        coalesce(_parse_number(offset) if as_text else offset, lit(0.0)).alias(
            "utc_offset_seconds"
        ),
        struct(
            *[
                json_string(document["daily_units"][name]).alias(name)
                for name in VARIABLE_TO_COLUMN
            ]
        ).alias("units"),
    )


def _parse_number(text: Column) -> Column:
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double")).when(
        text.isNotNull(), float("nan")
    )


def _is_non_finite(number: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also matches NaN.
    return F.abs(number) >= float("inf")


def _response_status() -> Column:
    payload = col("payload")
    num_days = array_size(payload["dates"])
    is_too_short = [
        coalesce(array_size(payload[name]), lit(0)) < num_days
        for name in VARIABLE_TO_COLUMN
    ]
    has_non_finite = [
        exists(F.slice(payload[name], 1, num_days), _is_non_finite)
        for name in VARIABLE_TO_COLUMN
    ]
    return (
        when(
            isnull("http_status") | (col("http_status") >= MIN_HTTP_ERROR_STATUS),
            "http_error",
        )
        .when(isnull("city"), "no_city")
        .when(payload.isNull(), "bad_json")
        .when(num_days.isNull(), "no_daily")
        .when(reduce(or_, is_too_short), "short_array")
        .when(exists(payload["dates"], isnull), "bad_date")
        .when(
            reduce(or_, has_non_finite) | _is_non_finite(payload["utc_offset_seconds"]),
            "bad_value",
        )
        .otherwise("ok")
    )
