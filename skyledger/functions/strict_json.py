"""JSON parsing that accepts only well-formed documents.

Spark's parsers stop after the first value and ignore trailing content. Each input is therefore wrapped in an array,
followed by a sentinel. The sentinel is the second element only if the input was exactly one JSON value. It is randomly
generated, so the input cannot spoof it.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_SENTINEL = f"seal_{uuid4().hex}"


def _wrap_with_sentinel(text: Column, sentinel: str) -> Column:
    return concat(lit("["), text, lit(f",{sentinel}]"))


def _null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    # Bind the value to a lambda variable so the JSON is parsed once, however often the predicate references it.
    return get(F.filter(array(value), predicate), 0)


def _parse(text: Column, fields: str) -> Column:
    """Parse the sentinel-wrapped array inside an envelope object, since Spark only reports type mismatches there."""
    envelope = concat(
        lit(f'{{"{_SENTINEL}":'),
        _wrap_with_sentinel(text, f'{{"{_SENTINEL}":true}}'),
        lit("}"),
    )
    return from_json(
        envelope,
        f"{_SENTINEL} ARRAY<STRUCT<{fields}, {_SENTINEL}: BOOLEAN>>, misfit STRING",
        _OPTIONS,
    )


def parse_strict(text: Column, fields: str) -> Column:
    """Parse a JSON object. Return null if it is malformed or any of ``fields`` is present with the wrong type."""
    return _null_unless(
        _parse(text, fields),
        lambda e: e["misfit"].isNull() & get(e[_SENTINEL], 1)[_SENTINEL],
    )[_SENTINEL][0]


def parse_lenient(text: Column, fields: str) -> Column:
    """Parse a JSON object, setting fields of the wrong type to null. Return null if it is not a well-formed object."""
    is_well_formed = parse_strict(text, "any_field: STRING").isNotNull()
    return when(is_well_formed, from_json(text, f"STRUCT<{fields}>", _OPTIONS))


def parse_objects(text: Column, fields: Sequence[str]) -> Column:
    """Extract ``fields`` as variants from each JSON array element. Return null if the input is not a well-formed array.

    Non-object elements yield no field values.
    """
    wrapped = _wrap_with_sentinel(text, f'["{_SENTINEL}"]')
    parsed = _null_unless(
        try_parse_json(wrapped),
        lambda pair: try_variant_get(pair, "$[1][0]", "string") == _SENTINEL,
    )
    objects = transform(
        try_variant_get(parsed, "$[0]", "array<variant>"),
        lambda element: struct(
            *[
                try_variant_get(element, f"$.{name}", "variant").alias(name)
                for name in fields
            ]
        ),
    )
    # Variants do not support duplicate keys. Fall back to parsing each element separately, keeping the last value per key.
    string_arrays = from_json(wrapped, "ARRAY<ARRAY<STRING>>", _OPTIONS)
    valid_arrays = _null_unless(
        string_arrays, lambda pair: get(pair, 1) == lit([_SENTINEL])
    )
    schema = ", ".join(f"{name} VARIANT" for name in fields)
    return coalesce(
        objects, transform(valid_arrays[0], lambda element: from_json(element, schema))
    )


def json_string(value: Column) -> Column:
    """Return a variant as a string, or null if it is not a JSON string."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_number(value: Column) -> Column:
    """Return a variant as a double, or null if it is not a JSON number."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )
