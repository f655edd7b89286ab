"""Fixed-point bit packing of readings to reduce shuffle size.

Instruments report values to one decimal place within a narrow range, but each fills all 8 bytes of a double and
compresses poorly. This codec packs up to six of them into one long. Values that do not fit stay in their original
column, so the encoding is lossless.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

_BITS_PER_VALUE = 10
# Code 0 is reserved for values left in their original column.
_MAX_CODE = (1 << _BITS_PER_VALUE) - 1


@dataclass(frozen=True)
class FixedPointCodec:
    """Codec that packs double columns into a single long.

    ``lowest`` maps each column to the lower bound of its expected range, which is 102 units wide.

    The packed column is inserted just ahead of ``before``, which should name another column that changes on every row,
    since varying bytes compress better when they are contiguous.
    """

    lowest: Mapping[str, int]
    before: str

    def __post_init__(self):
        if len(self.lowest) * _BITS_PER_VALUE > 64:
            raise ValueError(
                f"At most {64 // _BITS_PER_VALUE} columns fit into one long"
            )

    def pack(self, df: DataFrame) -> DataFrame:
        """Pack encodable values into the ``_tenths`` column and set them to null in their original columns."""
        code_cols = {name: f"_code_{index}" for index, name in enumerate(self.lowest)}
        encoded_df = df.selectExpr(
            "*", *(f"{self._code(name)} AS {code}" for name, code in code_cols.items())
        )
        fallback_exprs = {
            name: f"IF({code} = 0, `{name}`, NULL) AS `{name}`"
            for name, code in code_cols.items()
        }
        packed_expr = " | ".join(
            f"shiftleft({code}, {index * _BITS_PER_VALUE})"
            for index, code in enumerate(code_cols.values())
        )
        select_exprs = [fallback_exprs.get(name, f"`{name}`") for name in df.columns]
        select_exprs.insert(df.columns.index(self.before), f"{packed_expr} AS _tenths")
        return encoded_df.selectExpr(*select_exprs)

    def unpack(self, df: DataFrame) -> DataFrame:
        """Reverse ``pack``, restoring the original values and dropping ``_tenths``."""
        decode_exprs = {}
        for index, (name, lower_bound) in enumerate(self.lowest.items()):
            code = f"(shiftright(_tenths, {index * _BITS_PER_VALUE}) & {_MAX_CODE})"
            decode_exprs[name] = (
                f"IF({code} = 0, `{name}`, ({code} + {10 * lower_bound - 1}) / 10D) AS `{name}`"
            )
        return df.selectExpr(
            *(
                decode_exprs.get(name, f"`{name}`")
                for name in df.columns
                if name != "_tenths"
            )
        )

    def _code(self, name: str) -> str:
        value = f"`{name}`"
        scaled = f"rint(`{name}` * 10)"
        offset = 10 * self.lowest[name] - 1
        in_range = f"{scaled} > {offset} AND {scaled} <= {offset + _MAX_CODE}"
        # Negative zero compares equal to zero, so detect it by the sign of its reciprocal.
        is_exact = f"{scaled} / 10 = {value} AND ({value} != 0 OR pow({value}, -1) > 0)"
        return f"IF({in_range} AND {is_exact}, bigint({scaled}) - ({offset}), 0L)"
