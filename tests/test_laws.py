"""Laws that tie the named jobs together, and counts checked against plain Python."""

from __future__ import annotations

import pytest
from oracle import diff, plan_text, spark_rows
from pyspark.sql import functions as F

from ridelake.plans import reports, runs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_every_message_is_accounted_for(spark, folder):
    report = reports.cleaning_drop_report(spark, folder)
    totals = report.agg(*[F.sum(c).alias(c) for c in ["messages", "malformed", "dropped_fare", "rejected", "stored"]]).first()
    assert totals.messages == totals.malformed + totals.dropped_fare + totals.rejected + totals.stored
    assert totals.messages == spark.read.parquet(f"{folder}/ride_messages.parquet").count()
    assert totals.stored == runs.batch_ingest(spark, folder).count()
    assert totals.rejected == runs.ingest_rejects(spark, folder).count()
    assert totals.malformed + totals.dropped_fare == (
        totals.messages - reports.parse_and_clean(spark, folder).count()
    )


def test_stream_equals_batch_and_resume_equals_one_run(spark, folder):
    cols = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp", "event_date"]
    batch = spark_rows(runs.batch_ingest(spark, folder).select(cols))
    assert diff(spark_rows(runs.stream_ingest(spark, folder).select(cols)), batch) == ""
    assert diff(spark_rows(runs.stream_resume(spark, folder).select(cols)), batch) == ""
    replayed = spark_rows(runs.append_rides(spark, folder).select("batch_id").distinct())
    assert replayed == [(7,)]


def test_archive_runs_agree(spark, folder):
    whole = spark_rows(runs.raw_archive(spark, folder))
    assert diff(spark_rows(runs.archive_resume(spark, folder)), whole) == ""
    lines = spark_rows(runs.archive_jsonl(spark, folder))
    assert diff(lines, [(line,) for _, line in whole]) == ""
    stats = runs.archive_batching(spark, folder).first()
    assert stats.cap_held and stats.total_lines == len(whole)
    fanout = runs.stream_fanout(spark, folder).first()
    assert fanout.archive_lines == len(whole)
    assert fanout.fact_rows == runs.batch_ingest(spark, folder).count()
    assert fanout.rejects == runs.ingest_rejects(spark, folder).count()


def test_intake_laws(spark, folder):
    row = runs.intake_reconcile(spark, folder).first()
    assert row.payloads == row.accepted + row.rejected and row.published == row.accepted
    assert row.accepted == reports.validate_events(spark, folder).count()
    assert row.rejected == reports.rejected_events(spark, folder).count()
    verdicts = runs.intake_batch(spark, folder)
    assert verdicts.where(F.col("accepted") != (F.size("errors") == 0)).count() == 0
    summary = reports.validation_error_summary(spark, folder).agg(F.sum("payloads")).first()[0]
    assert summary >= row.rejected


def test_layout_and_mart_jobs(spark, folder):
    layout = runs.time_ordered_layout(spark, folder)
    assert layout.where("out_of_order <> 0").count() == 0
    assert layout.agg(F.sum("rows")).first()[0] == spark.read.parquet(f"{folder}/realtime_rides.parquet").count()
    mart = spark.read.parquet(f"{folder}/driver_daily_revenue.parquet").select(
        "driver_id", "calc_date", "total_rides", "total_revenue"
    )
    assert diff(spark_rows(runs.skip_empty_result(spark, folder)), spark_rows(mart)) == ""
    backfill = spark_rows(runs.revenue_backfill(spark, folder))
    assert diff(spark_rows(runs.revenue_backfill(spark, folder)), backfill) == ""


@pytest.mark.parametrize(
    "name",
    sorted(
        n
        for n in dir(reports)
        if callable(getattr(reports, n))
        and getattr(getattr(reports, n), "__module__", "") == reports.__name__
        and not n.startswith("_")
        and n != "encoded_daily_revenue"
    ),
)
def test_report_plans_stay_in_the_jvm(spark, folder, name):
    plan = plan_text(getattr(reports, name)(spark, folder))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_drop_report_matches_python(spark, data_root, name):
    import datetime as dt
    from collections import Counter, defaultdict

    import brute

    tables = f"{data_root}/{name}"
    want = defaultdict(Counter)
    for r in spark.read.parquet(f"{tables}/ride_messages.parquet").select("msg_ts", "value").collect():
        ts = r.msg_ts if r.msg_ts.tzinfo else r.msg_ts.replace(tzinfo=dt.timezone.utc)
        day = ts.astimezone(dt.timezone.utc).date()
        fields = brute.parse_message(r.value)
        outcome, _ = brute.ingest_outcome(r.value)
        kind = "malformed" if all(f is None for f in fields) else {"dropped": "dropped_fare"}.get(outcome, outcome)
        want[day]["messages"] += 1
        want[day][kind] += 1
    got = {r.arrival_date: r for r in reports.cleaning_drop_report(spark, tables).collect()}
    assert set(got) == set(want)
    for day, counts in want.items():
        row = got[day]
        for col in ("messages", "malformed", "dropped_fare", "rejected", "stored"):
            assert getattr(row, col) == counts[col], (day, col)


def test_published_messages_parse_back_to_the_validated_events(spark, folder):
    from ridelake.operators.parsing import parse_events

    fields = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp"]
    published = parse_events(reports.publish_events(spark, folder), keep=["payload_id"])
    validated = reports.validate_events(spark, folder).withColumn("fare_amount", F.col("fare_amount").cast("float"))
    assert diff(spark_rows(published.select("payload_id", *fields)), spark_rows(validated.select("payload_id", *fields))) == ""


def test_typed_decode_gives_a_struct_for_every_message(spark, data_root):
    for name in ("sf0.01", "odd"):
        tables = f"{data_root}/{name}"
        decoded = reports.json_decode_typed(spark, tables)
        assert decoded.where(F.col("ride").isNull()).count() == 0
        assert decoded.count() == spark.read.parquet(f"{tables}/ride_messages.parquet").count()
