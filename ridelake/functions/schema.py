"""The data model: ride events, topic messages, intake bodies, the fact table and the mart."""

from __future__ import annotations

from pyspark.sql import types as T

# The six fields of a ride event, in the order they are declared everywhere.
RIDE_FIELDS = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp"]

RIDE_SCHEMA = T.StructType(
    [
        T.StructField("ride_id", T.StringType(), True),
        T.StructField("driver_id", T.IntegerType(), True),
        T.StructField("client_id", T.IntegerType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("fare_amount", T.FloatType(), True),
        T.StructField("event_timestamp", T.StringType(), True),
    ]
)

# One message of the ride topic, as a broker hands it over (Kafka columns renamed).
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("msg_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
    ]
)

# One body posted to the intake.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# Columns of the fact table as stored by the stream: the ride, its arrival time and its two partition columns.
ARRIVAL = "ingested_at"
FACT_PARTITIONS = ["event_date", "batch_id"]
FACT_COLUMNS = [*RIDE_FIELDS, ARRIVAL, *FACT_PARTITIONS]

FACT_SCHEMA = T.StructType(
    list(RIDE_SCHEMA.fields)
    + [
        T.StructField(ARRIVAL, T.TimestampType(), True),
        T.StructField("event_date", T.DateType(), True),
        T.StructField("batch_id", T.LongType(), True),
    ]
)

# Columns of the stored rides table that earlier runs of the stream left behind.
STORED_RIDE_COLUMNS = RIDE_FIELDS + ["ingested_at", "batch_id"]

# The daily revenue mart, keyed by (driver_id, calc_date) and partitioned by calc_date.
MART_COLUMNS = ["driver_id", "total_rides", "total_revenue", "calc_date"]
MART_KEY = ["driver_id", "calc_date"]
MART_PARTITION = "calc_date"
MONEY = T.DecimalType(28, 2)
FARE_CENTS = T.DecimalType(18, 2)

MART_SCHEMA = T.StructType(
    [
        T.StructField("driver_id", T.IntegerType(), True),
        T.StructField("total_rides", T.IntegerType(), True),
        T.StructField("total_revenue", MONEY, True),
        T.StructField("calc_date", T.DateType(), True),
    ]
)

# The one status word that counts as revenue, compared exactly.
COMPLETED = "completed"

# Fares at or above this bound do not fit DECIMAL(18,2) and are refused by the fact table.
FARE_LIMIT = 1e16


def ddl(schema: T.StructType) -> str:
    """Spark DDL text for a struct schema, for CREATE TABLE statements."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
