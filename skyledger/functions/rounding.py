"""The rounding rule applied to all published metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

# Half a unit in the ninth decimal place. Smaller differences from a threshold are floating-point noise and count as equal.
FLOAT_TOLERANCE = 5e-10

# Below this magnitude a double is accurate to nine decimal places, so plain arithmetic can replace decimal rounding.
_ARITHMETIC_LIMIT = 1e5


def hundredths(value: Column | str) -> Column:
    """Round ``value`` to 9 decimal places and then to 2, with ties rounded away from zero.

    The first step makes the result independent of summation order. Both steps are combined into a single
    multiply-add, because Spark's built-in rounding allocates a ``BigDecimal`` for every value.
    """
    value = col(value) if isinstance(value, str) else value
    scaled = value * 100 + signum(value) * (0.5 + 100 * FLOAT_TOLERANCE)
    return when(F.abs(value) < _ARITHMETIC_LIMIT, scaled.cast("long") / 100).otherwise(
        F.round(F.round(value, 9), 2)
    )
