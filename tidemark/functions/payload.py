"""Decoding and parsing of broker message payloads.

A message value is UTF-8 text holding one JSON object with five string fields.
Parsing is lenient (single quotes allowed, trailing text ignored) and never
drops a message: unreadable values give five null fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The five payload fields, in the order the log table stores them.
PAYLOAD_FIELDS = ("service", "soc", "expiration_date", "client_id", "start_date")

PAYLOAD_SCHEMA = StructType([StructField(name, StringType()) for name in PAYLOAD_FIELDS])

# Column that the JSON reader fills with the raw text of a value it cannot read.
CORRUPT_FIELD = "_corrupt_record"

# Quarantine reasons, from the most basic defect to the least.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_NOT_UTF8 = "not_utf8"
REASON_NOT_JSON_OBJECT = "not_json_object"


def decode_text(binary: Column | str) -> Column:
    """Binary to string, replacing each maximal malformed UTF-8 subsequence by U+FFFD."""
    c = F.col(binary) if isinstance(binary, str) else binary
    return F.make_valid_utf8(c.cast("string"))


def parse_struct(text: Column | str, more_fields: Sequence[str] = ()) -> Column:
    """Parse JSON text into a struct of the five fields, `more_fields` and the corrupt-record marker.

    The struct is null for null or blank text; for text that is not one JSON
    object the fields are null and the marker holds the text.
    """
    c = F.col(text) if isinstance(text, str) else text
    schema = StructType([StructField(name, StringType()) for name in (*PAYLOAD_FIELDS, *more_fields, CORRUPT_FIELD)])
    return F.from_json(c, schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD})


def is_json_object(parsed: Column) -> Column:
    """True when the parsed struct came from one readable JSON object."""
    return parsed.isNotNull() & parsed[CORRUPT_FIELD].isNull()


def payload_columns(parsed: Column, more_fields: Sequence[str] = ()) -> list[Column]:
    """The five payload fields and `more_fields` of a parsed struct, null unless the value was one JSON object."""
    ok = is_json_object(parsed)
    return [F.when(ok, parsed[name]).alias(name) for name in (*PAYLOAD_FIELDS, *more_fields)]


def bad_value_reason(value: Column | str, parsed: Column) -> Column:
    """Why a raw message value cannot be ingested, or null when it can."""
    v = F.col(value) if isinstance(value, str) else value
    return (
        F.when(v.isNull(), F.lit(REASON_NULL))
        .when(F.length(v) == 0, F.lit(REASON_EMPTY))
        .when(~F.is_valid_utf8(v.cast("string")), F.lit(REASON_NOT_UTF8))
        .when(~is_json_object(parsed), F.lit(REASON_NOT_JSON_OBJECT))
    )


# Name of the parsed payload struct column added by `with_parsed`.
PARSED = "_payload"


def with_parsed(messages, *keep, more_fields: Sequence[str] = ()):
    """Project `keep` columns plus the parsed payload struct, parsed once per message.

    Later expressions read the struct column instead of repeating the parse,
    which conditional expressions (CASE chains, filters) would otherwise do.
    """
    return messages.select(*keep, parse_struct(decode_text("value"), more_fields).alias(PARSED))
