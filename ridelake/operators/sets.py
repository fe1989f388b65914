"""Restricting rows to a set of dates held in another frame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_dates(rows: DataFrame, column: str, dates: DataFrame) -> DataFrame:
    """The rows whose ``column`` is among the dates in the column of that name in ``dates``.

    The first and the last date are found by a subquery when the plan runs, and prune the
    partitions of a table partitioned by that column.
    """
    first, last = (dates.agg(end(column)).scalar() for end in (F.min, F.max))
    return rows.where(F.col(column).between(first, last)).join(dates.distinct(), column, "left_semi")
