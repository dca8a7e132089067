"""Decoding of raw messages into events. A malformed payload never fails the job.

The ``payload`` column holds the message bytes; other columns pass through. All operators support
both batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    explode,
    get,
    inline,
    isnull,
    lit,
    lpad,
    regexp_extract,
    rpad,
    split,
    struct,
    unix_millis,
    when,
)

from burstwatch.functions.columns import let, expand_struct
from burstwatch.functions.json_text import (
    are_strings,
    infer_field_types,
    parse_object,
    decode_utf8,
    parse_long,
    preserve_number_literals,
)

# Top-level message fields, in the order producers serialize them.
WIRE_FIELDS = ("type", "ip", "event_time", "url")
_WIRE_SCHEMA = ", ".join(f"{name}: string" for name in WIRE_FIELDS)

# Rejection reasons for strict decoding, in order of precedence.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
WRONG_TYPE = "wrong_type"

# Fast path: most messages are plain, with exactly the four fields in order and no escapes.
# Splitting those on quotes is several times cheaper than parsing them as JSON.
_PLAIN_STRING = r'"[^"\\\x00-\x1f]*+"'
_PLAIN_TIME = r'(?:[1-9][0-9]{0,17}|"[0-9]{1,18}")'
_PLAIN_MESSAGE = (
    rf'\A\{{"type": ?{_PLAIN_STRING}, ?"ip": ?{_PLAIN_STRING}, ?'
    rf'"event_time": ?{_PLAIN_TIME}, ?"url": ?{_PLAIN_STRING}\}}\z'
)

_ISO_INSTANT = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_FRACTIONAL_NUMBER = r"\A(\d+)(?=[.eE])(?:\.(\d+))?(?:[eE]\+?(\d\d?))?\z"


def decode(messages: DataFrame) -> DataFrame:
    """Add ``event_type``, ``ip``, ``event_time``, ``url``, ``is_object`` and ``error``.

    Parsing is permissive: missing fields become null, non-string values become compact JSON text,
    and an event time that is not a 64-bit integer (quoted or unquoted) becomes null. ``error`` is
    the rejection reason under strict decoding, or null for a valid message.
    """
    text, tokens = col("_text"), col("_pieces")
    parsed = parse_object(text, _WIRE_SCHEMA)
    decoded = when(tokens.isNull(), _decode_parsed_fields(text, col("_fields")))
    return (
        messages.withColumn("_text", decode_utf8("payload"))
        .withColumn("_pieces", _split_plain_message(text))
        .withColumn("_fields", when(tokens.isNull(), get(parsed, 0)))
        .withColumn("_decoded", decoded.otherwise(_decode_plain_message(tokens)))
        .select(*messages.columns, expand_struct(col("_decoded")))
    )


def valid_events(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages with all four fields present and correctly typed."""
    return decoded.where(col("error").isNull()).drop("payload", "is_object", "error")


def parseable_events(decoded: DataFrame) -> DataFrame:
    """Return the decoded messages that are JSON objects, whether or not their fields are valid."""
    return decoded.where("is_object").drop("payload", "is_object", "error")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the raw messages that ``valid_events`` excludes, with their ``error``."""
    rejected = decoded.where(col("error").isNotNull())
    return rejected.drop("event_type", "ip", "event_time", "url", "is_object")


def recover_event_times(rejected: DataFrame) -> DataFrame:
    """Recover events from ``rejected_messages`` whose only error is the event time format.

    ``time_form`` records the original format: a ``date`` such as ``2024-02-29T23:00:00Z``, or
    milliseconds with a ``fraction``, which is truncated.
    """
    text = decode_utf8("payload")
    fields = col("_fields")
    raw_values = preserve_number_literals(text, {"event_time": fields["event_time"]})
    raw_time = col("_written")
    iso_time_ms = unix_millis(
        when(raw_time.rlike(_ISO_INSTANT), raw_time).try_cast("timestamp")
    )
    integer_part, fraction, exponent = (
        regexp_extract(raw_time, _FRACTIONAL_NUMBER, group) for group in (1, 2, 3)
    )
    shifted_digits = rpad(fraction, lpad(exponent, 2, "0").cast("int"), "0")
    event_time = coalesce(
        iso_time_ms, concat(integer_part, shifted_digits).try_cast("bigint")
    )
    return (
        rejected.where(col("error") == WRONG_TYPE)
        .withColumn("_fields", explode(parse_object(text, _WIRE_SCHEMA)))
        .withColumn("_written", explode(raw_values))
        .where(event_time.isNotNull() & are_strings(text, _text_fields(fields)))
        .select(
            *rejected.drop("payload", "error").columns,
            fields["type"].alias("event_type"),
            fields["ip"].alias("ip"),
            event_time.alias("event_time"),
            fields["url"].alias("url"),
            when(iso_time_ms.isNull(), "fraction").otherwise("date").alias("time_form"),
        )
    )


def explode_fields(messages: DataFrame) -> DataFrame:
    """Return one row per top-level JSON object field, with ``field_name`` and ``json_kind``."""
    text, tokens = col("_text"), col("_pieces")
    time_kind = when(_extract_unquoted_time(tokens) == "", "string").otherwise("number")
    plain_fields = (
        struct(
            lit(name).alias("field_name"),
            (time_kind if name == "event_time" else lit("string")).alias("json_kind"),
        )
        for name in WIRE_FIELDS
    )
    fields = when(tokens.isNull(), infer_field_types(text)).otherwise(
        array(*plain_fields)
    )
    return (
        messages.withColumn("_text", decode_utf8("payload"))
        .withColumn("_pieces", _split_plain_message(text))
        .select(*messages.columns, inline(fields))
    )


def _split_plain_message(text: Column) -> Column:
    """Split a plain message on double quotes; return null for any other message."""
    return when(text.rlike(_PLAIN_MESSAGE), split(text, '"'))


def _extract_unquoted_time(tokens: Column) -> Column:
    """Return the digits of a plain message's event time, or an empty string if it is quoted."""
    return btrim(tokens[10], lit(":, "))


def _decode_plain_message(tokens: Column) -> Column:
    """Decode a plain message by reading each value from its fixed token position."""
    unquoted_time = _extract_unquoted_time(tokens)
    event_time = (
        when(unquoted_time == "", tokens[11])
        .otherwise(unquoted_time)
        .try_cast("bigint")
    )
    url = element_at(tokens, -2)
    return _build_decoded_struct(
        tokens[3], tokens[7], event_time, url, lit(True), lit(None)
    )


def _decode_parsed_fields(text: Column, fields: Column) -> Column:
    """Decode any message from its parsed ``fields``, which is null unless it is a JSON object."""
    event_time = parse_long(fields["event_time"])
    error = (
        when(fields.isNull(), MALFORMED)
        .when(
            exists(array(*(fields[name] for name in WIRE_FIELDS)), isnull),
            MISSING_FIELD,
        )
        .when(
            event_time.isNull() | ~are_strings(text, _text_fields(fields)), WRONG_TYPE
        )
    )
    return let(
        preserve_number_literals(text, _text_fields(fields)),
        lambda values: _build_decoded_struct(
            values[0], values[1], event_time, values[2], fields.isNotNull(), error
        ),
    )


def _text_fields(fields: Column) -> dict[str, Column]:
    return {name: fields[name] for name in ("type", "ip", "url")}


def _build_decoded_struct(*values: Column) -> Column:
    names = ("event_type", "ip", "event_time", "url", "is_object", "error")
    return struct(
        *(value.alias(name) for value, name in zip(values, names, strict=True))
    )
