"""Parse topic messages into typed rides and apply the stream's one cleaning rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.functions.codec import parsed_object, typed_fields
from ridelake.functions.schema import RIDE_FIELDS


def parse_events(messages: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """Six typed ride columns per message; message metadata is dropped unless named in ``keep``.

    Works on ``value`` as BINARY (a broker) or STRING (text files, tests). A value that is not one
    JSON object (empty, truncated, null, an array or a scalar, led by a byte-order mark or followed by
    anything) gives six nulls. Otherwise a field is null where missing or unusable. Keys match
    case-sensitively, the last of repeated keys wins, single quotes are accepted, string fields take
    strings and numbers as their JSON text, integer fields take only JSON integers within 32 bits, and
    the fare takes JSON numbers rounded to 32 bits. Resends stay repeated.
    """
    keep = keep or []
    parsed = computed_once(messages, keep, _parsed=parsed_object(value))
    return computed_once(parsed, keep, **{f: c for f, c in zip(RIDE_FIELDS, typed_fields(F.col("_parsed")))})


def decode_rides(messages: DataFrame, keep: list[str] | None = None, value: str = "value") -> DataFrame:
    """``keep`` columns and the parsed fields as one struct ``ride``, which is never null itself."""
    keep = keep or []
    return parse_events(messages, keep, value).select(*keep, F.struct(*RIDE_FIELDS).alias("ride"))


def computed_once(df: DataFrame, keep: list[str], **named: "F.Column") -> DataFrame:
    """``keep`` columns plus the ``named`` expressions, each evaluated exactly once per row.

    Without a boundary, Catalyst inlines a parsed struct into every later reference to
    one of its fields, so a filter and a projection over six fields would parse each
    message a dozen times. Passing the row through ``inline(array(struct(...)))`` (a
    ``Generate``) evaluates the parse once and hands its result on as plain columns.
    """
    row = F.struct(*[F.col(c) for c in keep], *[e.alias(n) for n, e in named.items()])
    return df.select(F.inline(F.array(row)))


def filter_positive_fare(rides: DataFrame) -> DataFrame:
    """Keep rides whose fare is above zero.

    Null, zero, negative zero and negative fares go; NaN and positive infinity count as
    above zero in Spark and stay (the fact table's checks divert them later). Status
    and the other fields play no part.
    """
    return rides.where(F.col("fare_amount") > F.lit(0.0))


def parse_and_clean(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse then clean: the same transform serves batch and streaming input."""
    return messages.transform(lambda df: parse_events(df, keep)).transform(filter_positive_fare)


def is_malformed() -> "F.Column":
    """True when all six parsed fields are null, as for a value that is not one JSON object."""
    cond = None
    for f in RIDE_FIELDS:
        c = F.col(f).isNull()
        cond = c if cond is None else cond & c
    return cond
