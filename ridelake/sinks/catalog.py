"""Catalog tables for the fact table and the mart, created if absent and safe to repeat.

Both are Parquet tables at given locations: the fact table partitioned by
``(event_date, batch_id)``, the mart by ``calc_date``. Plain Parquet tables accept
``NOT NULL`` without enforcing it and refuse primary keys, so the writers themselves
enforce non-null fields (the fact table's checks) and unique keys (the mart upsert).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ridelake.functions.schema import FACT_PARTITIONS, FACT_SCHEMA, MART_PARTITION, MART_SCHEMA, ddl
from ridelake.sinks.fact_table import ensure_partitioned


def _quote_path(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def ensure_fact_table(spark: SparkSession, name: str, path: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` for the fact table at ``path``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(FACT_SCHEMA)}) USING parquet "
        f"PARTITIONED BY ({', '.join(FACT_PARTITIONS)}) LOCATION '{_quote_path(path)}'"
    )


def ensure_mart_table(spark: SparkSession, name: str, path: str) -> None:
    """``CREATE TABLE IF NOT EXISTS`` for the daily revenue mart at ``path``."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({ddl(MART_SCHEMA)}) USING parquet "
        f"PARTITIONED BY ({MART_PARTITION}) LOCATION '{_quote_path(path)}'"
    )


def ensure_tables(
    spark: SparkSession,
    fact_path: str,
    mart_path: str,
    fact_name: str = "realtime_rides",
    mart_name: str = "driver_daily_revenue",
) -> None:
    """Create both tables if absent, and register the partitions written so far.

    Jobs write by path, so run this after them to read new partitions by table name.
    """
    ensure_partitioned(spark, FACT_SCHEMA, FACT_PARTITIONS, fact_path)
    ensure_partitioned(spark, MART_SCHEMA, [MART_PARTITION], mart_path)
    ensure_fact_table(spark, fact_name, fact_path)
    ensure_mart_table(spark, mart_name, mart_path)
    for name in (fact_name, mart_name):
        spark.catalog.recoverPartitions(name)
        spark.catalog.refreshTable(name)
