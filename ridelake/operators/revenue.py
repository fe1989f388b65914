"""Revenue per driver: the stored rides' filters, per-driver counts and sums, the daily figure.

Every aggregation here is one ``groupBy().agg()`` of counts and sums, which Spark plans
as a partial aggregate before the shuffle and a final one after it. A hot driver is
therefore pre-aggregated inside each task and reaches the shuffle as one row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.dates import run_date, with_event_date
from ridelake.functions.money import (
    billable_fare,
    exact_revenue,
    float32_revenue,
    float_to_cents,
    narrow_count,
)
from ridelake.functions.schema import COMPLETED, MONEY
from ridelake.operators.sets import in_dates


def is_completed() -> Column:
    """Status equal to ``completed`` exactly: case, white space and Unicode matter.

    Null for a null status, which a filter drops; a plain equality reaches the Parquet
    scan as a pushed filter.
    """
    return F.col("status") == F.lit(COMPLETED)


def filter_completed(rides: DataFrame) -> DataFrame:
    """Keep rides whose status is exactly ``completed``; all columns unchanged."""
    return rides.where(is_completed())


def filter_event_day(rides: DataFrame, day: dt.date | str) -> DataFrame:
    """Keep rides whose event date equals ``day``; a null event date never matches.

    On a fact table partitioned by ``event_date`` this filter prunes partitions; on
    raw rides the date is derived from the timestamp text. Columns are unchanged.
    """
    columns = rides.columns
    dated = with_event_date(rides)
    return dated.where(F.col("event_date") == run_date(day)).select(*columns)


def qualifies() -> Column:
    """A ride counts as revenue: completed, with a driver, and a finite fare in (0, 10^16)."""
    return is_completed() & F.col("driver_id").isNotNull() & billable_fare("fare_amount")


def qualifying_rides(rides: DataFrame) -> DataFrame:
    """Revenue rides with their event date, all dates; rows without a valid date drop out."""
    return with_event_date(rides).where(qualifies() & F.col("event_date").isNotNull())


def rides_per_driver(rides: DataFrame) -> DataFrame:
    """Rows per driver, no filter: repeats and repeated ride ids count; null is its own group."""
    return rides.groupBy("driver_id").agg(F.count(F.lit(1)).alias("total_rides"))


def revenue_per_driver(rides: DataFrame) -> DataFrame:
    """Exact sum in cents of each driver's billable fares; a driver without any has 0.00."""
    return rides.groupBy("driver_id").agg(
        F.coalesce(exact_revenue("fare_amount"), F.lit(0).cast(MONEY)).alias("total_revenue")
    )


def monthly_driver_revenue(mart: DataFrame) -> DataFrame:
    """Rides and exact revenue per driver and calendar month, from rows of the mart.

    ``month`` is the month's first day. A null figure is left out of its sum, and a month with
    no figure at all has a null sum. A month without rows gives no row.
    """
    month = F.trunc("calc_date", "month").alias("month")
    return mart.groupBy("driver_id", month).agg(
        F.sum("total_rides").alias("total_rides"), F.sum("total_revenue").alias("total_revenue")
    )


def daily_driver_revenue(rides: DataFrame, day: dt.date | str) -> DataFrame:
    """Completed rides and exact revenue per driver for one event date, stamped with it.

    Drivers without a qualifying ride get no row. Rides of other dates and arrival
    times never change the result.
    """
    return (
        filter_event_day_rows(rides, day)
        .groupBy("driver_id")
        .agg(
            narrow_count(F.count(F.lit(1))).alias("total_rides"),
            exact_revenue("fare_amount").alias("total_revenue"),
        )
        .select("driver_id", "total_rides", "total_revenue", run_date(day).alias("calc_date"))
    )


def filter_event_day_rows(rides: DataFrame, day: dt.date | str) -> DataFrame:
    """Qualifying rides of one event date (the input of the daily figure)."""
    dated = with_event_date(rides)
    return dated.where((F.col("event_date") == run_date(day)) & qualifies())


def daily_driver_revenue_float32(rides: DataFrame, day: dt.date | str) -> DataFrame:
    """The same rides and groups, with revenue summed from 32-bit fares and narrowed to 32 bits."""
    return (
        filter_event_day_rows(rides, day)
        .groupBy("driver_id")
        .agg(
            narrow_count(F.count(F.lit(1))).alias("total_rides"),
            float32_revenue("fare_amount").alias("total_revenue"),
        )
        .select("driver_id", "total_rides", "total_revenue", run_date(day).alias("calc_date"))
    )


def revenue_by_driver_day(rides: DataFrame, dates: DataFrame | None = None) -> DataFrame:
    """The daily figure for every event date at once, keyed by (driver_id, calc_date).

    ``dates`` (one ``calc_date`` column) restricts the result to those dates. Their range is
    a filter, which prunes the partitions of a stored fact table; a semi join does the rest.
    """
    q = qualifying_rides(rides)
    if dates is not None:
        q = in_dates(q, "event_date", dates.select(F.col("calc_date").alias("event_date")))
    return q.groupBy("driver_id", F.col("event_date").alias("calc_date")).agg(
        narrow_count(F.count(F.lit(1))).alias("total_rides"),
        exact_revenue("fare_amount").alias("total_revenue"),
    ).select("driver_id", "total_rides", "total_revenue", "calc_date")


def revenue_for_dates(rides: DataFrame, days: list[dt.date]) -> DataFrame:
    """The daily figure for a bounded list of dates, as one aggregation (a backfill's new rows)."""
    q = qualifying_rides(rides).where(F.col("event_date").isin(list(days)))
    return q.groupBy("driver_id", F.col("event_date").alias("calc_date")).agg(
        narrow_count(F.count(F.lit(1))).alias("total_rides"),
        exact_revenue("fare_amount").alias("total_revenue"),
    ).select("driver_id", "total_rides", "total_revenue", "calc_date")


def cast_measures(rides: DataFrame) -> DataFrame:
    """Per driver and event date, the measures narrowed as the mart's first loader did.

    ``total_rides`` is a 32-bit count, ``revenue_f32`` the float sum narrowed to 32
    bits, and ``total_revenue`` that float stored as a two-place decimal.
    """
    return (
        qualifying_rides(rides)
        .groupBy("driver_id", "event_date")
        .agg(
            narrow_count(F.count(F.lit(1))).alias("total_rides"),
            float32_revenue("fare_amount").alias("revenue_f32"),
        )
        .withColumn("total_revenue", float_to_cents("revenue_f32"))
    )
