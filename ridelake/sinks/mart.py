"""The daily revenue mart: create it if absent, and upsert new daily results into it.

The mart is Parquet partitioned by ``calc_date``. An upsert rewrites only the dates the
new rows touch, with dynamic partition overwrite: each touched date is replaced by its
old rows whose key is not among the new ones plus the new rows. Matched measures are
replaced, never added to; keys missing from the new rows stay; other dates are not
read or written. Null or repeated new keys fail the job before anything is written.

Unlike a database transaction, the partition swap is not atomic across dates, and it
allows one writer at a time.
"""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridelake.functions.schema import MART_COLUMNS, MART_PARTITION, MART_SCHEMA, ddl
from ridelake.operators.merge import check_keys, merged_partitions
from ridelake.sources.tables import is_missing, read_mart
from ridelake.workspace import materialize

log = logging.getLogger(__name__)


def mart_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema(MART_SCHEMA).parquet(path)
        return True
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return False


def ensure_mart(spark: SparkSession, path: str, table: str | None = None) -> None:
    """Create an empty mart at ``path`` if there is none; safe to repeat.

    With ``table``, also register it in the catalog (``CREATE TABLE IF NOT EXISTS``).
    """
    if not mart_exists(spark, path):
        spark.createDataFrame([], MART_SCHEMA).write.mode("ignore").partitionBy(MART_PARTITION).parquet(path)
    if table:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({ddl(MART_SCHEMA)}) "
            f"USING parquet PARTITIONED BY ({MART_PARTITION}) LOCATION '{path}'"
        )


def write_mart_partitions(rows: DataFrame, path: str) -> None:
    """Replace the mart partitions present in ``rows``; small dates get one file, large ones several."""
    (
        rows.select(*MART_COLUMNS)
        .hint("rebalance", MART_PARTITION)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(MART_PARTITION)
        .parquet(path)
    )


def upsert_revenue(spark: SparkSession, mart_path: str, new_rows: DataFrame, label: str = "new rows") -> int:
    """Merge ``new_rows`` into the mart at ``mart_path`` by (driver_id, calc_date).

    Returns the number of new rows applied. With none, logs a warning naming ``label``,
    writes nothing and succeeds. The new rows are materialised once in the shared
    checkpoint folder, so the source is scanned once for the key check, the empty check
    and the write.
    """
    ensure_mart(spark, mart_path)
    new = materialize(new_rows.select(*MART_COLUMNS))
    count = check_keys(new)
    if count == 0:
        log.warning("no rows for %s: mart left unchanged", label)
        return 0
    merged = merged_partitions(read_mart(spark, mart_path), new)
    write_mart_partitions(merged, mart_path)
    log.info("upserted %d rows for %s", count, label)
    return count


def load_mart(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Store mart rows as a fresh partitioned mart at ``path`` (initial load or copy)."""
    check_keys(rows)
    rows.select(*MART_COLUMNS).hint("rebalance", MART_PARTITION).write.mode("overwrite").partitionBy(
        MART_PARTITION
    ).parquet(path)
