"""The JSON payload of a benchmark message: decoding and encoding.

Wire format: ``{"message_no":N,"Time":T}`` where ``N`` is the sequence number
and ``T`` the producer's clock in epoch milliseconds just before the send.

Decoding is lenient the way common Java JSON libraries are: field names may
be unquoted, numbers may be quoted text, a fraction is truncated toward zero,
white space and extra fields are ignored.  Field names are case-sensitive.
Everything runs as built-in expressions (one JSON parse per row, in the JVM).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Decode statuses, in the order they are tested.
MALFORMED = "malformed"
BAD_TIME = "bad_time"
BAD_MESSAGE_NO = "bad_message_no"
OK = "ok"

_CORRUPT = "_corrupt_record"
_END = "__end"

# Both fields are read as text so that quoted numbers and fractions survive
# parsing; the numeric conversion happens afterwards with try_cast.
_PAYLOAD_TEXT_SCHEMA = T.StructType([
    T.StructField("message_no", T.StringType()),
    T.StructField("Time", T.StringType()),
    T.StructField(_END, T.StringType()),
])

_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowUnquotedFieldNames": "true",
}


def _to_long(text: Column) -> Column:
    """Numeric text -> bigint, truncating a fraction toward zero; NULL if not numeric."""
    return text.try_cast(T.DecimalType(38, 18)).try_cast(T.LongType())


# The canonical wire text, as the producer writes it: no spaces, plain decimal
# integers without leading zeros, at most 18 digits (always within bigint).
_CANONICAL = r'^[{]"message_no":-?(0|[1-9][0-9]{0,17}),"Time":-?(0|[1-9][0-9]{0,17})[}]$'
_TIME_KEY = ',"Time":'


def parse_payload(value: Column | str = "value") -> Column:
    """Parse the payload text into ``struct<message_no, Time, _corrupt_record>`` of strings.

    The parser ignores what follows an object.  So the payload is parsed as the
    first element of an array with an end mark behind it: anything but one
    whole object leaves no such pair, and is kept in ``_corrupt_record``.
    """
    value = F.col(value) if isinstance(value, str) else value
    pair = F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":1}}]')),
                       T.ArrayType(_PAYLOAD_TEXT_SCHEMA), _PARSE_OPTIONS)

    def fields(parsed: Column) -> Column:
        first, end = F.get(parsed, F.lit(0)), F.get(parsed, F.lit(1))
        whole = (F.size(parsed) == 2) & first.isNotNull() & end.getField(_END).eqNullSafe("1")
        return F.when(whole, F.struct(
            first.getField("message_no").alias("message_no"), first.getField("Time").alias("Time"),
            F.lit(None).cast("string").alias(_CORRUPT))).otherwise(F.struct(
                F.lit(None).cast("string").alias("message_no"), F.lit(None).cast("string").alias("Time"),
                F.coalesce(value, F.lit("")).alias(_CORRUPT)))

    # the outer call only names the parsed pair, which would else be parsed for each use
    return F.get(F.transform(F.array(pair), fields), F.lit(0))


def _canonical_fields(value: Column) -> tuple[Column, Column]:
    """message_no and Time of a payload known to be in canonical form, cut out
    around the fixed field names (plain substring searches, no regex)."""
    m = F.substring_index(F.substring_index(value, _TIME_KEY, 1), ":", -1)
    t = F.substring_index(F.substring_index(value, _TIME_KEY, -1), "}", 1)
    return m.cast(T.LongType()), t.cast(T.LongType())


def payload_fields(value: Column | str = "value") -> Column:
    """The distinct names at the top level of a payload object, whatever they are, in
    order, with JSON escapes resolved; NULL for anything but an object."""
    value = F.col(value) if isinstance(value, str) else value
    parsed = F.from_json(value, T.MapType(T.StringType(), T.StringType()), _PARSE_OPTIONS)
    usual = F.array(F.lit("message_no"), F.lit("Time"))
    return F.when(value.rlike(_CANONICAL), usual).otherwise(F.array_distinct(F.map_keys(parsed)))


def decode_parsed(parsed: Column) -> Column:
    """``struct<message_no bigint, sent_ms bigint, status string>`` from a parsed payload.

    ``status`` is the first that applies: ``malformed`` (NULL, empty, or not a
    JSON object; both fields NULL), ``bad_time`` (no numeric ``Time``),
    ``bad_message_no`` (no numeric ``message_no``), else ``ok``.
    """
    malformed = parsed.isNull() | parsed.getField(_CORRUPT).isNotNull()
    message_no = F.when(~malformed, _to_long(parsed.getField("message_no")))
    sent_ms = F.when(~malformed, _to_long(parsed.getField("Time")))
    status = (F.when(malformed, F.lit(MALFORMED))
              .when(sent_ms.isNull(), F.lit(BAD_TIME))
              .when(message_no.isNull(), F.lit(BAD_MESSAGE_NO))
              .otherwise(F.lit(OK)))
    return F.struct(message_no.alias("message_no"), sent_ms.alias("sent_ms"),
                    status.alias("status"))


def decode_payload(value: Column | str = "value") -> Column:
    """Decode a payload into ``struct<message_no bigint, sent_ms bigint, status string>``
    in one expression (see ``decode_parsed``); ``with_decoded`` is the faster
    form for whole tables."""
    return decode_parsed(parse_payload(value))


def with_decoded(df: DataFrame, value: str = "value", metrics_name: str | None = None) -> DataFrame:
    """Add ``message_no``, ``sent_ms`` and ``status`` decoded from ``value``.

    Payloads in the canonical wire form -- nearly all of them -- are checked
    with one pattern match and their two numbers cut out around the field
    names; only the others go through the JSON parser, which sits in its own
    projection and runs only for those rows.

    The rows decoded per status are recorded as observed metrics (named
    ``metrics_name``, by default a fresh ``payload_status_*`` name), readable
    from the query's progress or an ``Observation``.  The observation also
    keeps later filters on the decoded columns above the decoding: pushed
    below it, a filter would repeat the whole decoding expression per row.
    """
    v = F.col(value)
    canon, parsed, decoded = "__canonical", "__parsed", "__decoded"
    m, t = _canonical_fields(v)
    # The cut-out stays in the decoded projection: the parsing projection
    # runs outside whole-stage code generation, the decoded one inside it.
    fast = F.struct(m.alias("message_no"), t.alias("sent_ms"), F.lit(OK).alias("status"))
    out = (df.withColumn(canon, F.coalesce(v.rlike(_CANONICAL), F.lit(False)))
             .withColumn(parsed, F.when(~F.col(canon), parse_payload(v)))
             .withColumn(decoded, F.when(F.col(canon), fast)
                         .otherwise(decode_parsed(F.col(parsed))))
             .withColumns({"message_no": F.col(f"{decoded}.message_no"),
                           "sent_ms": F.col(f"{decoded}.sent_ms"),
                           "status": F.col(f"{decoded}.status")})
             .drop(canon, parsed, decoded))
    name = metrics_name or f"payload_status_{uuid.uuid4().hex[:12]}"
    counts = [F.count(F.when(F.col("status") == s, 1)).alias(s)
              for s in (OK, MALFORMED, BAD_TIME, BAD_MESSAGE_NO)]
    return out.observe(name, *counts)


def encode_payload(message_no: Column | str = "message_no",
                   sent_ms: Column | str = "sent_ms") -> Column:
    """The wire text ``{"message_no":M,"Time":S}``: that field order, no spaces."""
    m = F.col(message_no) if isinstance(message_no, str) else message_no
    s = F.col(sent_ms) if isinstance(sent_ms, str) else sent_ms
    return F.to_json(F.struct(m.cast("long").alias("message_no"),
                              s.cast("long").alias("Time")))


def encode_key(message_no: Column | str = "message_no") -> Column:
    """The record key: the sequence number as plain decimal text."""
    m = F.col(message_no) if isinstance(message_no, str) else message_no
    return m.cast("long").cast("string")
