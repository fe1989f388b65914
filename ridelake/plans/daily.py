"""The daily revenue job and its repairs: one date, a backfill range, or only the late dates.

All three ensure the mart, aggregate on the executors (no rows collected), and make one
mart write that rewrites only the dates with new rows. Running any of them again gives
the same mart. Late rides are stored by the ingest and count once their date is run
again; ``late_date_rerun`` finds and reruns exactly those dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.dates import as_date, date_range, run_date
from ridelake.operators.audits import late_rides
from ridelake.operators.revenue import daily_driver_revenue, revenue_by_driver_day, revenue_for_dates
from ridelake.sinks.mart import ensure_mart, upsert_revenue


def daily_refresh(spark: SparkSession, rides: DataFrame, mart_path: str, day: dt.date | str) -> int:
    """Ensure the mart, compute per-driver revenue for ``day``, upsert it. Returns rows applied.

    ``day`` is bound as a typed DATE literal. An empty day logs a warning naming the
    date and writes nothing.
    """
    day = as_date(day)
    ensure_mart(spark, mart_path)
    return upsert_revenue(spark, mart_path, daily_driver_revenue(rides, day), label=f"run date {day}")


def revenue_backfill(
    spark: SparkSession, rides: DataFrame, mart_path: str, first: dt.date | str, last: dt.date | str
) -> int:
    """Rerun the daily job for every date from ``first`` to ``last`` in one aggregation and one write."""
    days = date_range(first, last)
    ensure_mart(spark, mart_path)
    new = revenue_for_dates(rides, days)
    return upsert_revenue(spark, mart_path, new, label=f"dates {days[0]}..{days[-1]}")


def late_dates(rides: DataFrame, first: dt.date | str, last: dt.date | str, hour_utc: int = 2) -> DataFrame:
    """Dates in the range with a revenue ride stored after that date's scheduled run."""
    lo, hi = run_date(first), run_date(last)
    return (
        late_rides(rides, hour_utc)
        .where((F.col("event_date") >= lo) & (F.col("event_date") <= hi))
        .select(F.col("event_date").alias("calc_date"))
        .distinct()
    )


def late_date_rerun(
    spark: SparkSession,
    rides: DataFrame,
    mart_path: str,
    first: dt.date | str,
    last: dt.date | str,
    hour_utc: int = 2,
) -> int:
    """Rerun the daily job for the late dates of a range only, in one write."""
    ensure_mart(spark, mart_path)
    new = revenue_by_driver_day(rides, late_dates(rides, first, last, hour_utc))
    return upsert_revenue(spark, mart_path, new, label=f"late dates {as_date(first)}..{as_date(last)}")
