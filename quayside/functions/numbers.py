"""Column expressions for file sizes, monetary amounts and non-finite doubles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTES_PER_MB = 1024 * 1024
MAX_AMOUNT = 1e9


def size_mb(size_bytes: Column) -> Column:
    """Convert bytes to megabytes, rounding half to even at one decimal place: 262,144 bytes becomes 0.2."""
    return F.bround(size_bytes / BYTES_PER_MB, 1)


def is_finite(value: Column) -> Column:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < math.inf)


def finite_or_null(value: Column) -> Column:
    return F.when(F.abs(value) < math.inf, value)


def to_cents(amount: Column) -> Column:
    """Convert an amount to cents, rounding half away from zero. Null, NaN and out-of-range amounts become 0.

    Unlike sums of doubles, sums of integer cents do not depend on row order. This uses plain
    arithmetic because Spark's built-in rounding allocates a decimal for every value.
    """
    cents = amount * 100
    truncated = cents.cast("bigint")
    carry = ((cents - truncated) * 2).cast("bigint")
    return F.when(F.abs(amount) <= MAX_AMOUNT, truncated + carry).otherwise(0)
