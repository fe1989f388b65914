from __future__ import annotations

from collections import Counter

from oracle import normalise, spark_rows
from pyspark.sql import functions as F

from ridelake.functions.dates import event_date
from ridelake.sinks.layout import compact_partitions, layout_order_stats, partition_file_stats, write_time_ordered

COLUMNS = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp", "ingested_at", "batch_id"]


def test_time_ordered_layout_on_odd_rows(spark, data_root, work):
    rides = spark.read.parquet(f"{data_root}/odd/realtime_rides.parquet")
    path = f"{work}/rides"
    write_time_ordered(rides, path, max_rows_per_file=500)
    stats = {r.event_date: (r.rows, r.out_of_order) for r in layout_order_stats(spark, path).collect()}
    expected = Counter(r.d for r in rides.select(event_date("event_timestamp").alias("d")).collect())
    assert {d: n for d, (n, _) in stats.items()} == dict(expected)
    assert all(bad == 0 for _, bad in stats.values())
    assert None in stats


def test_compaction_keeps_rows_and_never_adds_files(spark, data_root, work):
    rides = spark.read.parquet(f"{data_root}/odd/realtime_rides.parquet")
    path = f"{work}/rides"
    write_time_ordered(rides, path, max_rows_per_file=40)
    before = {r.event_date: r.files for r in partition_file_stats(spark, path).collect()}
    compact_partitions(spark, path, target_file_bytes=4096)
    after = {r.event_date: r.files for r in partition_file_stats(spark, path).collect()}
    assert set(after) == set(before)
    assert all(after[d] <= before[d] for d in before)
    assert sum(after.values()) < sum(before.values())
    back = spark.read.parquet(path)
    assert normalise(spark_rows(back.select(*COLUMNS))) == normalise(spark_rows(rides.select(*COLUMNS)))
    moved = back.where(~F.col("event_date").eqNullSafe(event_date("event_timestamp"))).count()
    assert moved == 0
    stats = layout_order_stats(spark, path).collect()
    assert all(r.out_of_order == 0 for r in stats)


def test_compacting_the_stream_fact_table_keeps_batches(spark, data_root, work):
    from ridelake.sinks.fact_table import write_ride_batch
    from ridelake.sources.tables import read_fact_table

    rides = spark.read.parquet(f"{data_root}/odd/realtime_rides.parquet").select(*COLUMNS[:6])
    fact = f"{work}/fact"
    for bid in range(3):
        write_ride_batch(rides.repartition(6), bid, fact, f"{work}/rejects")
    cols = ["event_date", "batch_id"]
    before = {(r.event_date, r.batch_id): r.files for r in partition_file_stats(spark, fact, cols).collect()}
    rows_before = normalise(spark_rows(read_fact_table(spark, fact)))
    compact_partitions(spark, fact, cols, target_file_bytes=1 << 30, only=F.col("batch_id") <= 1)
    after = {(r.event_date, r.batch_id): r.files for r in partition_file_stats(spark, fact, cols).collect()}
    assert set(after) == set(before)
    assert all(after[k] == 1 for k in after if k[1] <= 1)
    assert all(after[k] == before[k] for k in after if k[1] == 2)
    assert normalise(spark_rows(read_fact_table(spark, fact))) == rows_before
    write_ride_batch(rides, 1, fact, f"{work}/rejects")
    assert read_fact_table(spark, fact).where("batch_id = 1").count() == read_fact_table(spark, fact).where(
        "batch_id = 2"
    ).count()


def test_time_ordered_layout_spreads_a_hot_timestamp(spark, work):
    from ridelake.sinks.layout import write_time_ordered as write

    # Made-up rides for the test: a third are exact copies of one row with a default timestamp.
    rows = [("r0", 0, 1, "completed", 5.0, "1970-01-01T00:00:00") if i % 3 == 0
            else (f"r{i}", i, 1, "completed", 5.0, f"2026-03-{1 + i % 28:02d}T10:{i % 60:02d}:00")
            for i in range(3000)]
    rides = spark.createDataFrame(rows, "ride_id string, driver_id int, client_id int, status string, "
                                        "fare_amount float, event_timestamp string")
    path = f"{work}/rides"
    # At this size AQE would merge every range into one task; large inputs are not merged.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write(rides, path)
    finally:
        spark.conf.set(key, before)
    files = partition_file_stats(spark, path).collect()
    hot = [r.files for r in files if str(r.event_date) == "1970-01-01"][0]
    assert hot > 1
    assert all(r.out_of_order == 0 for r in layout_order_stats(spark, path).collect())
