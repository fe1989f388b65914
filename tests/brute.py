"""Plain-Python versions of the row-level rules, used to check the Spark expressions.

They are slow and run in one process, so tests use them only on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

RIDE_FIELDS = ["ride_id", "driver_id", "client_id", "status", "fare_amount", "event_timestamp"]
INT_TEXT = re.compile(r"[+-]?[0-9]+")
NUMBER_TEXT = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


class _Refused(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Refused("repeated key")
    return dict(pairs)


def _no_constants(name):
    raise _Refused(name)


def validate(body):
    """(errors, typed fields) for one intake body, by the intake rules."""
    if body is None:
        return ["body"], None
    try:
        obj = json.loads(body, object_pairs_hook=_pairs, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return ["body"], None
    if not isinstance(obj, dict):
        return ["body"], None
    errors, values = [], {}
    for name in RIDE_FIELDS:
        v = obj.get(name)
        ok, value = False, None
        if v is None:
            pass
        elif name in ("ride_id", "status", "event_timestamp"):
            ok, value = isinstance(v, str), v
        elif name in ("driver_id", "client_id"):
            if isinstance(v, bool):
                ok = False
            elif isinstance(v, int):
                ok, value = -(2**31) <= v < 2**31, v
            elif isinstance(v, float):
                ok = math.isfinite(v) and v.is_integer() and -(2**31) <= v < 2**31
                value = int(v) if ok else None
            elif isinstance(v, str) and INT_TEXT.fullmatch(v):
                n = int(v)
                ok, value = -(2**31) <= n < 2**31, n
        else:
            if isinstance(v, bool):
                ok = False
            elif isinstance(v, (int, float)):
                f = float(v)
                ok, value = math.isfinite(f), f
            elif isinstance(v, str) and NUMBER_TEXT.fullmatch(v):
                f = float(v)
                ok, value = math.isfinite(f), f
        if ok:
            values[name] = value
        else:
            errors.append(name)
    errors.sort()
    return errors, (values if not errors else None)


def json_shape(line):
    """(json_type, sorted distinct keys) of a line parsed as JSON plus NaN/Infinity literals."""
    try:
        v = json.loads(line)
    except (ValueError, TypeError, RecursionError):
        return None, None
    if isinstance(v, dict):
        return "object", sorted(set(v.keys()))
    if isinstance(v, list):
        return "array", None
    if isinstance(v, str):
        return "string", None
    if isinstance(v, bool):
        return "boolean", None
    if v is None:
        return "null", None
    return "number", None


def event_date(text):
    if text is None or len(text) < 10:
        head = text
    else:
        head = text[:10]
    if head is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) or head[:4] == "0000":
        return None
    try:
        return dt.date.fromisoformat(head)
    except ValueError:
        return None


def _f32(x):
    import struct

    try:
        return struct.unpack("f", struct.pack("f", x))[0]
    except OverflowError:
        return math.inf if x > 0 else -math.inf


class NumberText(str):
    """A JSON number as written."""


def _lenient_object(text):
    """JSON object with NaN/Infinity literals and single quotes allowed; None if not one."""
    for quoted in (text, text.replace("'", '"')):
        try:
            obj = json.loads(quoted, parse_int=NumberText, parse_float=NumberText)
        except (ValueError, RecursionError):
            continue
        return obj if isinstance(obj, dict) else None
    return None


def _parsed_field(name, v):
    """A parsed JSON value as the ride field takes it, None if it does not fit."""
    if name in ("ride_id", "status", "event_timestamp"):
        return str(v) if isinstance(v, str) else None
    if name in ("driver_id", "client_id"):
        whole = isinstance(v, NumberText) and re.fullmatch("-?[0-9]+", v)
        return int(v) if whole and -(2**31) <= int(v) < 2**31 else None
    return _f32(float(v)) if isinstance(v, (NumberText, float)) else None


def parse_message(value):
    """The six parsed fields of one topic message, by the stream's permissive rules."""
    text = "" if value is None else bytes(value).decode("utf-8", errors="replace")
    obj = None if text.startswith("\ufeff") else _lenient_object(text)
    return tuple(_parsed_field(name, (obj or {}).get(name)) for name in RIDE_FIELDS)


def ingest_outcome(value):
    """What the ingest does with one message: ("dropped", None), ("stored", date) or ("rejected", reasons)."""
    fields = parse_message(value)
    fare = fields[4]
    if fare is None or not (math.isnan(fare) or fare > 0):
        return "dropped", None
    day = event_date(fields[5])
    reasons = []
    if fields[5] is not None and day is None:
        reasons.append("bad_date")
    if math.isnan(fare) or math.isinf(fare) or fare >= 1e16:
        reasons.append("bad_fare")
    if any(f is None for f in fields):
        reasons.append("null_field")
    return ("rejected", reasons) if reasons else ("stored", day)
