"""Null-safe arithmetic.

Null is the library's only missing value: NaN, infinities and undefined results all become null.
"""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite(value: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two columns, returning null on division by zero or overflow."""
    return finite(F.try_divide(numerator, denominator))


def signed_log1p(value: ColumnOrName) -> Column:
    """Compute ``sign(x) * ln(1 + |x|)`` to compress heavy tails while distinguishing loss from profit."""
    return F.signum(value) * F.log1p(F.abs(value))


def clip(value: ColumnOrName, low: float, high: float) -> Column:
    """Clip to ``[low, high]``. Preserves nulls, unlike plain ``least`` and ``greatest``."""
    return F.when(
        F.isnotnull(value), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.when(condition, 1).otherwise(0)


def conditional_share(condition: ColumnOrName) -> Column:
    """Aggregate function: return the fraction of rows matching the condition, or null for no rows."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def deterministic_uniform(key: ColumnOrName, seed: int | str) -> Column:
    """Return a pseudo-random number in [0, 1) that depends only on the key and the seed.

    Unlike ``rand``, the result is stable across repartitioning and task retries.
    """
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) / float(2**53)


def sql_double(value: float) -> str:
    """Format a finite number as an exact SQL double literal.

    Large expressions are faster to send to the JVM as SQL strings.
    """
    return f"({float(value)!r}D)"


def numeric_array_literal(
    values: Iterable[float], element_type: str = "double"
) -> Column:
    """Build an array literal from a single string to avoid one JVM call per element."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(
        f"array<{element_type}>"
    )


def build_in_filter(column_name: str, values: Iterable[int]) -> Column:
    """Build an ``IN`` predicate that can be pushed down to a Parquet scan."""
    values_sql = ", ".join(f"{value:d}" for value in values)
    return F.expr(f"{column_name} IN ({values_sql})") if values_sql else F.lit(False)
