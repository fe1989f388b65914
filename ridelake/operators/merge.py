"""Merging new daily results into the mart by key: insert, replace on conflict, delete nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.schema import MART_COLUMNS, MART_KEY, MART_PARTITION
from ridelake.operators.sets import in_dates


class KeyViolation(ValueError):
    """New rows carry a null or repeated (driver_id, calc_date) key."""


def key_violations(new_rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keys of the new rows that the mart's primary key would refuse: null or repeated."""
    key = key or MART_KEY
    any_null = None
    for k in key:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    return (
        new_rows.groupBy(*key)
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(any_null | (F.col("rows") > F.lit(1)))
    )


def check_keys(new_rows: DataFrame, key: list[str] | None = None) -> int:
    """Count the new rows, raising ``KeyViolation`` if a key is null or repeated.

    One aggregation returns both figures, so nothing but two numbers reaches the
    driver; only on a violation does a second job fetch the first offending key.
    """
    key = key or MART_KEY
    any_null = None
    for k in key:
        c = F.col(k).isNull()
        any_null = c if any_null is None else any_null | c
    per_key = new_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
    summary = per_key.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        F.count(F.when(any_null | (F.col("rows") > F.lit(1)), F.lit(1))).alias("bad"),
    ).first()
    if summary["bad"]:
        bad = key_violations(new_rows, key).limit(1).collect()
        raise KeyViolation(f"new rows repeat or null a key: {bad[0].asDict()}")
    return int(summary["rows"])


def merged_partitions(mart: DataFrame, new_rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """The full new contents of every mart partition (calc_date) the new rows touch.

    Old rows of those dates whose key is not among the new rows stay as they were;
    keys in the new rows take the new measures. Dates the new rows do not touch are
    not returned, so writing this frame with dynamic partition overwrite rewrites only
    the touched dates. A mart partitioned by ``calc_date`` is read only between the first
    and the last of them.
    """
    key = key or MART_KEY
    old = in_dates(mart.select(*MART_COLUMNS), MART_PARTITION, new_rows.select(MART_PARTITION))
    kept = old.join(new_rows.select(*key), key, "left_anti")
    return kept.unionByName(new_rows.select(*MART_COLUMNS))
