"""Read-only named queries: scans, filters, decoders, revenue figures and audits.

Each function takes a SparkSession and a tables folder (``<folder>/<table>.parquet``)
and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.codec import decode_payload as payload_text
from ridelake.functions.codec import is_valid_utf8, json_encode
from ridelake.functions.dates import event_date as event_date_of
from ridelake.functions.schema import RIDE_FIELDS, STORED_RIDE_COLUMNS
from ridelake.operators import audits, revenue
from ridelake.operators.parsing import decode_rides
from ridelake.operators.parsing import filter_positive_fare as keep_positive_fare
from ridelake.operators.parsing import parse_and_clean as parse_and_clean_messages
from ridelake.operators.parsing import parse_events as parse_messages
from ridelake.operators.validation import rejected_events as refused
from ridelake.operators.validation import validate_events as accepted
from ridelake.operators.validation import validate_payloads
from ridelake.sinks.topic import encode_events
from ridelake.sources.tables import read_table
from ridelake.sources.tables import rides_scan as scan_rides

# Run date of the daily reports when none is given.
RUN_DATE = dt.date(2026, 3, 15)


def _rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_rides(spark, tables_dir)


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_messages")


def _payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ride_payloads")


# Scans and filters over stored rides ------------------------------------------------


def rides_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rides, every column unchanged, repeats kept."""
    return _rides(spark, tables_dir).select(*STORED_RIDE_COLUMNS)


def filter_completed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rides whose status is exactly ``completed``."""
    return revenue.filter_completed(rides_scan(spark, tables_dir))


def filter_event_day(spark: SparkSession, tables_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Stored rides whose event date is the run date."""
    return revenue.filter_event_day(rides_scan(spark, tables_dir), day)


def filter_positive_fare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rides with a fare above zero (NaN and +infinity included)."""
    return keep_positive_fare(rides_scan(spark, tables_dir))


def event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored ride's event date, read from its timestamp text as written."""
    return _rides(spark, tables_dir).select("event_timestamp", event_date_of("event_timestamp").alias("event_date"))


# Revenue ----------------------------------------------------------------------------


def rides_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per driver, repeats included; null drivers form one group."""
    return revenue.rides_per_driver(_rides(spark, tables_dir))


def revenue_per_driver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact sum in cents of each driver's billable fares (0.00 when none)."""
    return revenue.revenue_per_driver(_rides(spark, tables_dir))


def daily_driver_revenue(spark: SparkSession, tables_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """Completed rides and exact revenue per driver for the run date."""
    return revenue.daily_driver_revenue(_rides(spark, tables_dir), day)


def daily_driver_revenue_float32(spark: SparkSession, tables_dir: str, day: dt.date = RUN_DATE) -> DataFrame:
    """The daily figure with revenue summed from 32-bit fares and narrowed to a 32-bit float."""
    return revenue.daily_driver_revenue_float32(_rides(spark, tables_dir), day)


def cast_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per driver and event date, the measures narrowed to 32 bits and stored as cents."""
    return revenue.cast_measures(_rides(spark, tables_dir)).select(
        "driver_id", "event_date", "total_rides", "revenue_f32", "total_revenue"
    )


def encoded_daily_revenue(rides: DataFrame, day: dt.date) -> DataFrame:
    """End to end over ride events: encode as JSON, parse and clean, daily revenue for ``day``.

    Revenue is returned as DOUBLE for comparison with other engines.
    """
    messages = rides.select(json_encode(RIDE_FIELDS).alias("value"))
    cleaned = parse_and_clean_messages(messages)
    out = revenue.daily_driver_revenue(cleaned, day)
    return out.select("driver_id", "total_rides", F.col("total_revenue").cast("double"), "calc_date")


# Audits -----------------------------------------------------------------------------


def daily_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rides per event date and exact status text, to watch the status mix."""
    return audits.daily_status_counts(_rides(spark, tables_dir))


def duplicate_rides_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride events stored more than once, with their copies and distinct batches."""
    return audits.duplicate_rides_audit(_rides(spark, tables_dir))


def late_rides_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: revenue rides stored after that date's 02:00 run, their drivers and revenue."""
    return audits.late_rides_audit(_rides(spark, tables_dir))


def ingest_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event date: arrival lag of stored rides and how many arrived after the daily run."""
    return audits.ingest_lag_report(_rides(spark, tables_dir))


def mart_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver-days where the stored mart and a fresh recomputation disagree."""
    mart = read_table(spark, tables_dir, "driver_daily_revenue")
    return audits.mart_drift(mart, _rides(spark, tables_dir))


def cleaning_drop_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival date: every message as malformed, dropped for its fare, rejected or stored."""
    return audits.cleaning_drop_report(_messages(spark, tables_dir))


# Topic messages ---------------------------------------------------------------------


def decode_payload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message bytes decoded as UTF-8, with a flag for bytes that are not valid UTF-8."""
    return _messages(spark, tables_dir).select(
        "msg_partition",
        "msg_offset",
        payload_text("value").alias("text"),
        is_valid_utf8("value").alias("valid_utf8"),
    )


def json_decode_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message parsed permissively against the six-field ride schema."""
    return decode_rides(_messages(spark, tables_dir), keep=["msg_partition", "msg_offset"])


def parse_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages as six typed ride columns; fields that do not parse are null."""
    return parse_messages(_messages(spark, tables_dir))


def parse_and_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed topic messages with a fare above zero, the stream's cleaning rule."""
    return parse_and_clean_messages(_messages(spark, tables_dir))


def json_encode_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored ride serialised as one JSON object of its six fields."""
    return _rides(spark, tables_dir).select(json_encode(RIDE_FIELDS).alias("value"))


# Raw archive ------------------------------------------------------------------------


def json_decode_schemaless(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each archive line's JSON kind and top-level keys, with no schema imposed."""
    lines = read_table(spark, tables_dir, "raw_archive_lines")
    return audits.decode_archive_lines(lines, keep=["object_key", "line_no"])


def archive_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines per record shape: JSON kind and set of top-level keys."""
    return audits.archive_key_profile(json_decode_schemaless(spark, tables_dir))


def driver_revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly rides and revenue per driver, over the mart and the earlier months moved out of it."""
    current, earlier = (read_table(spark, tables_dir, t) for t in ("driver_daily_revenue", "driver_revenue_history"))
    return revenue.monthly_driver_revenue(current.unionByName(earlier))


def current_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest known status of each ride, to see which are open, completed or cancelled."""
    return audits.current_rides(_rides(spark, tables_dir))


# Intake -----------------------------------------------------------------------------


def _verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate_payloads(_payloads(spark, tables_dir), keep=["payload_id"])


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted intake bodies as typed ride events."""
    return accepted(_verdicts(spark, tables_dir))


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused intake bodies with the names of the failing fields."""
    return refused(_verdicts(spark, tables_dir))


def validation_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused intake bodies per failing field name."""
    return audits.validation_error_summary(rejected_events(spark, tables_dir))


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message each accepted payload publishes (the payload id names its source row)."""
    return encode_events(validate_events(spark, tables_dir), keep=["payload_id"])


# Equivalent SQL ---------------------------------------------------------------------
# The same results written as DuckDB SQL over views named after the tables. They serve
# as an independent statement of each report, checked against the Spark plans above.

# Event date as written: a strict yyyy-MM-dd prefix naming a real date (year 0000 excluded).
EVENT_DATE_SQL_EXPR = (
    "CASE WHEN regexp_full_match(substr(event_timestamp, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND substr(event_timestamp, 1, 4) <> '0000' "
    "THEN CAST(try_strptime(substr(event_timestamp, 1, 10), '%Y-%m-%d') AS DATE) END"
)
# A fare that counts as revenue, and that fare in cents (halves away from zero).
BILLABLE_SQL_EXPR = "(fare_amount > 0 AND fare_amount < 1e16)"
CENTS_SQL_EXPR = "CAST(round(CAST(fare_amount AS DOUBLE), 2) AS DECIMAL(18,2))"
QUALIFIES_SQL_EXPR = f"(status = 'completed' AND driver_id IS NOT NULL AND {BILLABLE_SQL_EXPR})"

RIDES_SCAN_SQL = (
    "SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp, ingested_at, batch_id "
    "FROM realtime_rides"
)
FILTER_COMPLETED_SQL = f"SELECT * FROM ({RIDES_SCAN_SQL}) WHERE status = 'completed'"
FILTER_EVENT_DAY_SQL = f"SELECT * FROM ({RIDES_SCAN_SQL}) WHERE {EVENT_DATE_SQL_EXPR} = DATE '2026-03-15'"
FILTER_POSITIVE_FARE_SQL = f"SELECT * FROM ({RIDES_SCAN_SQL}) WHERE fare_amount > 0"
EVENT_DATE_SQL = f"SELECT event_timestamp, {EVENT_DATE_SQL_EXPR} AS event_date FROM realtime_rides"

RIDES_PER_DRIVER_SQL = "SELECT driver_id, count(*) AS total_rides FROM realtime_rides GROUP BY driver_id"
REVENUE_PER_DRIVER_SQL = (
    "SELECT driver_id, CAST(coalesce(sum(CASE WHEN "
    f"{BILLABLE_SQL_EXPR} THEN {CENTS_SQL_EXPR} END), 0) AS DECIMAL(28,2)) AS total_revenue "
    "FROM realtime_rides GROUP BY driver_id"
)
DAILY_DRIVER_REVENUE_SQL = (
    "SELECT driver_id, CAST(count(*) AS INTEGER) AS total_rides, "
    f"CAST(sum({CENTS_SQL_EXPR}) AS DECIMAL(28,2)) AS total_revenue, DATE '2026-03-15' AS calc_date "
    f"FROM realtime_rides WHERE {QUALIFIES_SQL_EXPR} AND {EVENT_DATE_SQL_EXPR} = DATE '2026-03-15' "
    "GROUP BY driver_id"
)
DAILY_DRIVER_REVENUE_FLOAT32_SQL = (
    "SELECT driver_id, CAST(count(*) AS INTEGER) AS total_rides, "
    "CAST(sum(CAST(fare_amount AS DOUBLE)) AS FLOAT) AS total_revenue, DATE '2026-03-15' AS calc_date "
    f"FROM realtime_rides WHERE {QUALIFIES_SQL_EXPR} AND {EVENT_DATE_SQL_EXPR} = DATE '2026-03-15' "
    "GROUP BY driver_id"
)
CAST_MEASURES_SQL = (
    "SELECT driver_id, event_date, total_rides, revenue_f32, "
    "CAST(round(CAST(revenue_f32 AS DOUBLE), 2) AS DECIMAL(28,2)) AS total_revenue FROM ("
    "SELECT driver_id, event_date, CAST(count(*) AS INTEGER) AS total_rides, "
    "CAST(sum(CAST(fare_amount AS DOUBLE)) AS FLOAT) AS revenue_f32 FROM ("
    f"SELECT *, {EVENT_DATE_SQL_EXPR} AS event_date FROM realtime_rides) "
    f"WHERE {QUALIFIES_SQL_EXPR} AND event_date IS NOT NULL GROUP BY driver_id, event_date)"
)
DAILY_STATUS_COUNTS_SQL = (
    f"SELECT {EVENT_DATE_SQL_EXPR} AS event_date, status, count(*) AS rides "
    f"FROM realtime_rides GROUP BY {EVENT_DATE_SQL_EXPR}, status"
)
DUPLICATE_RIDES_AUDIT_SQL = (
    "SELECT ride_id, driver_id, client_id, status, fare_amount, event_timestamp, "
    "count(*) AS copies, count(DISTINCT batch_id) AS batches FROM realtime_rides "
    "GROUP BY ride_id, driver_id, client_id, status, fare_amount, event_timestamp HAVING count(*) > 1"
)
LATE_RIDES_AUDIT_SQL = (
    "SELECT event_date, count(*) AS late_rides, count(DISTINCT driver_id) AS late_drivers, "
    f"CAST(sum({CENTS_SQL_EXPR}) AS DECIMAL(28,2)) AS late_revenue FROM ("
    f"SELECT *, {EVENT_DATE_SQL_EXPR} AS event_date FROM realtime_rides) "
    f"WHERE {QUALIFIES_SQL_EXPR} AND event_date IS NOT NULL "
    "AND epoch_us(ingested_at) > (CAST(event_date - DATE '1970-01-01' AS BIGINT) + 1) * 86400000000 + 7200000000 "
    "GROUP BY event_date"
)
FRESH_REVENUE_SQL = (
    "SELECT driver_id, event_date AS calc_date, CAST(count(*) AS INTEGER) AS total_rides, "
    f"CAST(sum({CENTS_SQL_EXPR}) AS DECIMAL(28,2)) AS total_revenue FROM ("
    f"SELECT *, {EVENT_DATE_SQL_EXPR} AS event_date FROM realtime_rides) "
    f"WHERE {QUALIFIES_SQL_EXPR} AND event_date IS NOT NULL GROUP BY driver_id, event_date"
)
MART_DRIFT_SQL = (
    "SELECT coalesce(s.driver_id, f.driver_id) AS driver_id, coalesce(s.calc_date, f.calc_date) AS calc_date, "
    "s.total_rides AS stored_rides, s.total_revenue AS stored_revenue, "
    "f.total_rides AS fresh_rides, f.total_revenue AS fresh_revenue "
    "FROM driver_daily_revenue s FULL OUTER JOIN ("
    f"SELECT * FROM ({FRESH_REVENUE_SQL}) WHERE calc_date IN (SELECT calc_date FROM driver_daily_revenue)) f "
    "ON s.driver_id = f.driver_id AND s.calc_date = f.calc_date "
    "WHERE s.driver_id IS NULL OR f.driver_id IS NULL "
    "OR s.total_rides IS DISTINCT FROM f.total_rides OR s.total_revenue IS DISTINCT FROM f.total_revenue"
)
DRIVER_REVENUE_ROLLUP_SQL = (
    "SELECT driver_id, CAST(date_trunc('month', calc_date) AS DATE) AS month, "
    "CAST(sum(total_rides) AS BIGINT) AS total_rides, sum(total_revenue) AS total_revenue FROM ("
    "SELECT driver_id, calc_date, total_rides, total_revenue FROM driver_daily_revenue UNION ALL "
    "SELECT driver_id, calc_date, total_rides, total_revenue FROM driver_revenue_history) GROUP BY ALL"
)
EVENT_TIME_SQL_EXPR = (
    "CASE WHEN regexp_matches(substr(event_timestamp, 11, 9), '^[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$') "
    f"THEN {EVENT_DATE_SQL_EXPR} + TRY_CAST(substr(event_timestamp, 12, 8) AS TIME) + to_microseconds(CAST(rpad("
    "substr(regexp_extract(substr(event_timestamp, 20), '^[.]([0-9]+)', 1), 1, 6), 6, '0') AS BIGINT)) END"
)
CURRENT_RIDES_SQL = (
    "SELECT ride_id, status, event_time, events FROM ("
    "SELECT *, count(*) OVER (PARTITION BY ride_id) AS events, row_number() OVER (PARTITION BY ride_id ORDER BY "
    "event_time DESC NULLS LAST, ingested_at DESC, batch_id DESC, status DESC NULLS LAST) AS place "
    f"FROM (SELECT *, {EVENT_TIME_SQL_EXPR} AS event_time FROM realtime_rides)) WHERE place = 1"
)
