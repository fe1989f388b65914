"""Reading the stored tables: rides, the mart, intake bodies, topic messages, archive lines.

A "tables folder" holds one Parquet table per name, ``<folder>/<name>.parquet``. Reads
declare no filters or projections of their own: Catalyst pushes a query's filters and
column choices into the Parquet scan (``PushedFilters`` and ``ReadSchema`` in the plan).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridelake.functions.schema import FACT_COLUMNS, FACT_SCHEMA, MART_SCHEMA


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because nothing lies at its path."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder, as stored."""
    return spark.read.parquet(table_path(tables_dir, name))


def rides_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table of rides as stored: every column unchanged, repeats kept."""
    return read_table(spark, tables_dir, "realtime_rides")


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """A mart stored partitioned by ``calc_date`` at ``path``, with its declared types."""
    return spark.read.schema(MART_SCHEMA).parquet(path).select(*MART_SCHEMA.fieldNames())


def read_fact_table(spark: SparkSession, path: str) -> DataFrame:
    """A fact table stored partitioned by ``event_date`` and ``batch_id``."""
    return spark.read.schema(FACT_SCHEMA).parquet(path).select(*FACT_COLUMNS)


def read_dates(spark: SparkSession, path: str, days: Iterable[dt.date], schema: StructType, column: str) -> DataFrame:
    """Only the given dates of a table partitioned first by the date ``column``, listing only their folders.

    A table written by a stream gains a ``batch_id`` folder per micro-batch, so reading the
    whole table path would first list every partition of every date. A brace glob over
    the wanted date folders, with ``basePath`` set so the partition columns
    are kept, lists just those. Dates without a folder contribute no rows; a missing
    table is an error.
    """
    root, days = path.rstrip("/"), sorted({d.isoformat() for d in days})
    if not days:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema)
    try:
        found = reader.option("basePath", root).parquet(f"{root}/{column}={{{','.join(days)}}}")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        found = reader.parquet(root).where(F.lit(False))
    return found.select(*schema.fieldNames())


def read_fact_dates(spark: SparkSession, path: str, days: Iterable[dt.date]) -> DataFrame:
    """Only the given event dates of a fact table."""
    return read_dates(spark, path, days, FACT_SCHEMA, "event_date")


def read_jdbc_rides(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """The rides table of an external SQL database, read with Spark's JDBC source.

    With ``partition_column`` (a numeric or date column) and its bounds, the read is
    split into ``num_partitions`` range queries run by parallel tasks instead of one
    connection reading everything. Not exercised here: no database is available.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()
