"""The fact table's checks: which cleaned rides it can hold, and why the others are refused.

The table's columns are not nullable, its event date must be a real date, and a fare
must fit DECIMAL(18,2). Rows failing a check are diverted to a rejects table with
their reasons instead of being lost or breaking the daily query later.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.dates import with_event_date
from ridelake.functions.money import billable_fare
from ridelake.functions.schema import RIDE_FIELDS

# Reason codes, in code-point order so that the reasons array comes out sorted.
BAD_DATE = "bad_date"
BAD_FARE = "bad_fare"
NULL_FIELD = "null_field"


def check_reasons() -> Column:
    """Sorted reasons a ride (with ``event_date`` already derived) fails the checks; empty if none.

    - ``bad_date``: the timestamp text is present but gives no valid event date;
    - ``bad_fare``: the fare is present but not finite, above zero and below 10^16;
    - ``null_field``: any of the six ride fields is null.
    """
    any_null = None
    for f in RIDE_FIELDS:
        c = F.col(f).isNull()
        any_null = c if any_null is None else any_null | c
    bad_date = F.col("event_timestamp").isNotNull() & F.col("event_date").isNull()
    bad_fare = F.col("fare_amount").isNotNull() & ~billable_fare("fare_amount")
    # Concatenated one-element arrays rather than array_compact, whose lambda would
    # take the filter and projection out of whole-stage code generation.
    none = F.array().cast("array<string>")
    return F.concat(
        *[
            F.when(failed, F.array(F.lit(reason))).otherwise(none)
            for reason, failed in ((BAD_DATE, bad_date), (BAD_FARE, bad_fare), (NULL_FIELD, any_null))
        ]
    )


def with_checks(rides: DataFrame) -> DataFrame:
    """Add ``event_date`` and the ``reasons`` array to cleaned rides."""
    return with_event_date(rides).withColumn("reasons", check_reasons())


def passes() -> Column:
    return F.size("reasons") == F.lit(0)


def stored_rows(checked: DataFrame) -> DataFrame:
    """Rows the fact table holds."""
    return checked.where(passes())


def rejected_rows(checked: DataFrame) -> DataFrame:
    """Rows diverted to the rejects table, reasons included."""
    return checked.where(~passes())
