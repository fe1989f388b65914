"""Encoding and decoding of ride messages: UTF-8, typed JSON, schemaless JSON, JSON text.

All of these are built-in Spark expressions: they run in the JVM without Python,
and work the same on batch and streaming frames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.schema import RIDE_FIELDS, RIDE_SCHEMA


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str = "value") -> Column:
    """Message bytes as UTF-8 text; each invalid byte becomes U+FFFD, nothing else changes.

    A byte-order mark, control characters and white space are kept; null stays null.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def is_valid_utf8(value: Column | str = "value") -> Column:
    """True when the bytes are well-formed UTF-8, false when not, null for null."""
    return F.is_valid_utf8(_col(value).cast("string"))


def holds_one_value(text: Column, options: dict[str, str] | None = None) -> Column:
    """True when the text is exactly one JSON value, white space around it aside.

    Spark's parser stops after the first value. So the text is parsed as the only element of an
    array and as the only field of an object: what follows the value can end one of them early,
    but not both.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", options or {})
    fields = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "map<string,string>", options or {})
    return F.coalesce((F.size(items) == 1) & (F.size(fields) == 1), F.lit(False))


_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"


def _quoted_numbers(text: Column) -> Column:
    """Puts quotes around numbers in the string fields, so that parsing keeps their spelling (1.50, 1e5).

    Single quotes are looked for only where the text has no double ones, as they may then stand inside a string.
    """
    names = "|".join(f.name for f in RIDE_SCHEMA.fields if isinstance(f.dataType, T.StringType))

    def quoted(quote: str) -> Column:
        pattern = rf"({quote}(?:{names}){quote}\s*:\s*)({_NUMBER})(?=\s*[,}}])"
        return F.regexp_replace(text, pattern, f"$1{quote}$2{quote}")

    return F.when(text.contains('"'), quoted('"')).otherwise(quoted("'"))


def _usual_message() -> str:
    """Pattern of one flat object that holds ride fields only, each of its own type and without escapes.

    Numbers are short enough to be exact, and no zero has a sign.
    """
    whole = "(?:0|-?[1-9][0-9]{0,8})"
    values = {"string": r'"[^"\\\x00-\x1f]*+"', "int": whole, "float": rf"{whole}(?:\.[0-9]{{1,6}})?"}
    fields = "|".join(f'{f.name}": *+{values[f.dataType.simpleString()]}' for f in RIDE_SCHEMA.fields)
    return rf'^\{{(?:"(?:{fields})(?:, *+(?=")|(?=\}}))){{1,12}}\}}\z'


def parsed_object(value: Column | str = "value") -> Column:
    """A message parsed against the ride fields, for ``typed_fields`` to take them from.

    Most messages are flat objects with fitting values and are parsed straight into ``usual``, which takes
    a fraction of the time. Any other is held in ``other``, each field as a value of any kind.
    """
    text = decode_payload(value)
    usual = text.rlike(_usual_message())
    # Wider than the ride's own type, so that fares are rounded to 32 bits in the same way for all messages.
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString().replace('float', 'double')}" for f in RIDE_SCHEMA.fields)
    none = F.lit(None)
    return F.when(usual, F.struct(F.from_json(text, kinds).alias("usual"), none.alias("other"))).otherwise(
        F.struct(none.alias("usual"), _any_object(text).alias("other"))
    )


def _any_object(text: Column) -> Column:
    """The text parsed as the first of two elements of an array, whose second one holds a hash of the text.

    It is exactly one object if that element then comes second and last.
    """
    mark = F.xxhash64(text).cast("string")
    # A variant holds a value of any kind, so a later key replaces an earlier one even if it doesn't fit.
    kinds = ", ".join(f"{name}: variant" for name in RIDE_FIELDS)
    end = F.concat(F.lit(f',{{"{RIDE_FIELDS[0]}":"'), mark, F.lit('"}]'))
    pair = F.from_json(F.concat(F.lit("["), _quoted_numbers(text), end), f"array<struct<{kinds}>>")
    is_object = F.btrim(text, F.lit(" \t\r\n")).startswith("{")
    return F.struct(pair.alias("pair"), is_object.alias("is_object"), mark.alias("mark"))


def typed_fields(parsed: Column) -> list[Column]:
    """The six ride fields of a ``parsed_object``, null where missing or unusable."""
    usual, other = parsed["usual"], parsed["other"]
    pair = other["pair"]
    last = F.try_variant_get(F.get(pair, F.lit(1))[RIDE_FIELDS[0]], "$", "string")
    usable = other["is_object"] & (F.size(pair) == 2) & (last == other["mark"])
    return [
        F.when(usual.isNotNull(), usual[f.name].cast(f.dataType)).when(usable, _fitting(pair[0][f.name], f.dataType)).alias(f.name)
        for f in RIDE_SCHEMA.fields
    ]


def _fitting(held: Column, kind: T.DataType) -> Column:
    """A variant as the given type, null if it holds a value of another kind."""
    found = F.schema_of_variant(held)
    number = found.isin("BIGINT", "DOUBLE", "FLOAT") | found.startswith("DECIMAL")
    if isinstance(kind, T.StringType):
        return F.when(found == "STRING", F.try_variant_get(held, "$", "string"))
    if isinstance(kind, T.IntegerType):
        return F.when(found == "BIGINT", F.try_variant_get(held, "$", "int"))
    return F.when(number, F.try_variant_get(held, "$", "double").cast(kind))


def json_encode(struct_fields: list[str] | None = None, fare: str = "fare_amount") -> Column:
    """One JSON object text per row holding exactly the given fields (the ride's six by default).

    Nulls are written as JSON null rather than left out. Spark writes non-finite
    numbers as quoted strings, so the fare's ``"NaN"``, ``"Infinity"`` and
    ``"-Infinity"`` are turned back into the bare literals a JSON reader with
    non-numeric numbers expects. Inside a JSON string every quote is escaped, so the
    pattern can only match the fare's own value.
    """
    names = struct_fields or RIDE_FIELDS
    text = F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})
    if fare in names:
        text = F.regexp_replace(text, f'"{fare}":"(NaN|Infinity|-Infinity)"', f'"{fare}":$1')
    return text


def json_decode_schemaless(line: Column | str = "line") -> Column:
    """``json_type`` and ``keys`` of any JSON value, with no schema; both null for other text.

    The type is object, array, string, number, boolean or null; keys are an object's distinct
    top-level keys, sorted by code point. Accepts standard JSON plus the literals NaN, Infinity and
    -Infinity that Python's JSON writer emits; refuses single-quoted text.
    """
    text, strict = _col(line), {"allowSingleQuotes": "false"}
    first = F.substring(F.ltrim(F.translate(text, "\t\r\n", "   ")), 1, 1)
    kind = (
        F.when(first == "{", "object").when(first == "[", "array").when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean").when(first == "n", "null")
        .when(text.rlike(r"^\s*(-?[0-9]|-?Infinity\s*\z|NaN\s*\z)"), "number")
    )
    valid = F.when(holds_one_value(text, strict), kind)
    keys = F.array_sort(F.array_distinct(F.map_keys(F.from_json(text, "map<string,string>", strict))))
    return F.struct(valid.alias("json_type"), F.when(valid == "object", keys).alias("keys"))


def archive_line(value: Column | str = "value") -> Column:
    """The archived form of a message: its bytes with every CR and LF byte made a space.

    One message is then exactly one line. ``replace`` works on the raw bytes, so invalid
    UTF-8 and byte-order marks are kept; a null or empty value gives an empty line.
    """
    text = F.coalesce(_col(value).cast("string"), F.lit(""))
    return F.replace(F.replace(text, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))
