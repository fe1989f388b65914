"""Money: fares are 32-bit floats; revenue is summed exactly in cents.

A 32-bit float holds 19.99 as 19.989999771118164, so summing floats drifts and loses
cents above 131,072. Each fare is therefore rounded to cents (halves away from zero)
as DECIMAL(18,2) and the decimals are summed, which is exact and independent of row
order. Spark's sum of DECIMAL(18,2) is DECIMAL(28,2), the mart's type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.functions.schema import FARE_CENTS, FARE_LIMIT, MONEY


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def billable_fare(fare: Column | str = "fare_amount") -> Column:
    """True for a finite fare above zero and below 10^16; false for NaN and infinities.

    Null for a null fare, which a filter drops. Spark orders NaN above every number,
    so ``fare < 1e16`` also excludes NaN. Kept as two plain comparisons so that the
    Parquet scan receives them as pushed filters.
    """
    f = _col(fare)
    return (f > F.lit(0.0)) & (f < F.lit(FARE_LIMIT))


def fare_cents(fare: Column | str = "fare_amount") -> Column:
    """The fare's 32-bit value rounded to the nearest cent, halves away from zero.

    Only meaningful for billable fares; others give null instead of an overflow.
    """
    f = _col(fare)
    return F.when(billable_fare(f), f.cast(FARE_CENTS))


def exact_revenue(fare: Column | str = "fare_amount") -> Column:
    """Aggregate: exact sum of fares in cents as DECIMAL(28,2)."""
    return F.sum(fare_cents(fare)).cast(MONEY)


def float32_revenue(fare: Column | str = "fare_amount") -> Column:
    """Aggregate: fares' 32-bit values added in 64-bit floating point, narrowed to 32 bits."""
    return F.sum(_col(fare).cast("double")).cast("float")


def narrow_count(count: Column) -> Column:
    """A row count as a 32-bit integer; a larger one is an error, with ANSI mode off as well."""
    too_large = F.raise_error(F.lit("a row count does not fit 32 bits")).cast("int")
    return F.when(count > F.lit(2**31 - 1), too_large).otherwise(count.cast("int"))


def float_to_cents(value: Column | str) -> Column:
    """A 32-bit revenue figure stored as a two-place decimal, halves away from zero."""
    return _col(value).cast(MONEY)
