"""Decoders and encoders for the event topics.

Raw events (``status``, ``direction``, ``event_ts`` in epoch milliseconds) are
written by many producers and decoded leniently; typed events (``status``,
``direction``, ``rowtime`` as ISO-8601 UTC text) are written by this library
and decoded strictly.  Both decoders are built-in column expressions over the
binary ``value`` column of a topic (Spark's JSON reader with per-call
options), so they run in the JVM next to the scan, and both return a good
flag with a reason instead of failing the job on a bad message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON whitespace: space, tab, LF, CR.
JSON_BLANKS = " \t\n\r"

LENIENT_JSON = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowComments": "true",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

STRICT_JSON = {
    "allowUnquotedFieldNames": "false",
    "allowSingleQuotes": "false",
    "allowComments": "false",
    "allowNonNumericNumbers": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
}

RAW_SCHEMA = "status VARIANT, direction VARIANT, event_ts VARIANT"
TYPED_SCHEMA = "status STRING, direction STRING, rowtime STRING"

# yyyy-MM-ddTHH:mm:ss, an optional fraction of 1 to 9 digits, and a final Z.
ISO_UTC_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2})(\.([0-9]{1,9}))?Z\z"

LONG_MIN = -9223372036854775808
LONG_MAX = 9223372036854775807
# Largest magnitude of epoch milliseconds a microsecond timestamp can hold.
MILLIS_LIMIT = 9223372036854775
# First and last epoch milliseconds of the years 1 to 9999.
ISO_MILLIS = (-62135596800000, 253402300799999)


def utf8_text(value: Column) -> Column:
    """Bytes as UTF-8 text; each invalid sequence becomes U+FFFD."""
    return value.cast("string")


def _is_blank(text: Column) -> Column:
    return F.trim(text, F.lit(JSON_BLANKS)) == F.lit("")


def _scalar_text(v: Column) -> Column:
    """Text of a scalar JSON value: strings as is, numbers and booleans as JSON text."""
    return F.try_variant_get(v, "$", "string")


def _is_container(v: Column, text: Column) -> Column:
    """Whether a value with this ``text`` is an object or array; most texts tell by their first character that it isn't."""
    kind = F.schema_of_variant(v)
    return F.when(text.startswith("{") | text.startswith("["), kind.startswith("OBJECT") | kind.startswith("ARRAY")).otherwise(False)


def _no_object(value: Column, otherwise: str) -> Column:
    """Why a value gave no object."""
    return F.when(value.isNull(), F.lit("null value")).when(_is_blank(F.col("_text")), F.lit("empty or blank value")).otherwise(F.lit(otherwise))


def _with_object(df: DataFrame, schema: str, options: dict[str, str]) -> DataFrame:
    """Add ``_j``: ``_exact`` as one JSON object; null if it is anything else or if anything but comments follows it.

    Spark's parser stops after the first value, so the text is parsed as the
    only element of an array.  A text that closes that array itself would pass,
    and is also tried as the only field of an object.
    """
    text = F.col("_exact")
    # A column of its own, so that it is parsed once.
    df = df.withColumn("_parsed", F.from_json(F.concat(F.lit("["), text, F.lit("\n]")), f"ARRAY<STRUCT<{schema}>>", options))
    as_field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("\n}")), "v STRING, _corrupt STRING", options)
    closed = F.when(F.contains(text, F.lit("]")), as_field["_corrupt"].isNull()).otherwise(True)
    return df.withColumn("_j", F.when((F.size("_parsed") == 1) & closed, F.get("_parsed", F.lit(0))))


def _settled(df: DataFrame, **columns: Column) -> DataFrame:
    """Set columns so that a filter on them reads their values.

    Spark moves a filter below plain columns and puts their expressions in it, where each use of a column parses
    the message again.  It doesn't move one below a generator, here of one row for each row.
    """
    row = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.drop(*columns).select("*", F.inline_outer(F.array(row)))


# A string, a comment, or (second group) a number that is a value.
_STRING_OR_NUMBER = (
    r"""("(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'|/\*(?s:.*?)\*/|//[^\n]*+)"""
    r"""|(?<=[:\[,\s/])(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[\s,}\]/])(?!\s*+:)"""
)

# What any number looks like that parsing would rewrite; times such as 12:30:45.250Z in strings don't.
_REWRITTEN_NUMBER = r"[0-9]{19}|[:\[,\s/]-?(?:0|[0-9]++(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++))[\s,}\]/]"


def _keep_digits(text: Column) -> Column:
    """JSON text whose numbers are quoted, so that parsing keeps them as written (``1.50``, ``1e3``).

    Only numbers that parsing would rewrite need it: fractions, exponents and very long ones.  Quotes are put in
    through two control characters, since a replacement can't tell which group matched.
    """
    marked = F.regexp_replace(text, _STRING_OR_NUMBER, "$1\x01$2\x02")
    quoted = F.translate(F.replace(marked, F.lit("\x01\x02"), F.lit("")), "\x01\x02", '""')
    plain = ~text.rlike("[\x01\x02]")
    return F.when(text.rlike(r"[0-9][.eE]|[0-9]{19}") & text.rlike(_REWRITTEN_NUMBER) & plain, quoted).otherwise(text)


def decode_raw_events(df: DataFrame, value: str = "value", iso_years: bool = False) -> DataFrame:
    """Add ``_good``, ``_reason``, ``status``, ``direction`` and ``event_ts``.

    Rules: the value is read as UTF-8 and parsed as one lenient JSON object
    (unquoted names, single quotes and comments allowed; names are matched
    exactly; a repeated name keeps its last value).  ``status`` and
    ``direction`` become text and must not be objects or arrays.
    ``event_ts`` must be a whole number within 64 bits, given as a JSON number
    or a quoted number; missing or null means 0.  ``event_ts`` is returned as
    a UTC timestamp of those epoch milliseconds.  With ``iso_years`` it must lie in
    the years 1 to 9999, which ISO text can hold.
    """
    text = utf8_text(F.col(value))
    # Columns of their own, since each is used more than once.
    out = df.withColumn("_text", text).withColumn("_exact", _keep_digits(F.col("_text")))
    out = _with_object(out, RAW_SCHEMA, LENIENT_JSON)
    first, last = ISO_MILLIS if iso_years else (-MILLIS_LIMIT, MILLIS_LIMIT)
    out = out.withColumns({f"_{name}": _scalar_text(F.col(f"_j.{name}")) for name in ("status", "direction", "event_ts")})
    # Nearly all times are plain digits; only the others are read as decimals, which takes longer.
    digits = F.expr("try_cast(_event_ts AS BIGINT)")
    out = out.withColumn("_ms", F.when((digits.cast("string") == F.col("_event_ts")) & digits.between(first, last), digits))
    out = out.withColumn("_ets_dec", F.when(F.col("_ms").isNull(), F.expr("try_cast(_event_ts AS DECIMAL(38,18))")))
    whole = F.col("_ets_dec") == F.floor(F.col("_ets_dec"))
    in_range = (F.col("_ets_dec") >= F.lit(LONG_MIN)) & (F.col("_ets_dec") <= F.lit(LONG_MAX))
    reason = (
        F.when(F.col("_j").isNull(), _no_object(F.col(value), "not one JSON object"))
        .when(_is_container(F.col("_j.status"), F.col("_status")), F.lit("status is an object or array"))
        .when(_is_container(F.col("_j.direction"), F.col("_direction")), F.lit("direction is an object or array"))
        .when(F.col("_event_ts").isNull() | F.col("_ms").isNotNull(), F.lit(None))
        .when(F.col("_ets_dec").isNull(), F.lit("event_ts is not a number"))
        .when(~whole, F.lit("event_ts is not a whole number"))
        .when(~in_range, F.lit("event_ts is outside 64 bits"))
        .when(F.abs(F.col("_ets_dec")) > F.lit(MILLIS_LIMIT), F.lit("event_ts is outside the timestamp range"))
    )
    if iso_years:
        reason = reason.when(~F.col("_ets_dec").between(*ISO_MILLIS), F.lit("event_ts is outside the years 1 to 9999"))
    millis = F.when(F.col("_event_ts").isNull(), F.lit(0).cast("long")).otherwise(
        F.coalesce(F.col("_ms"), F.col("_ets_dec").cast("long"))
    )
    out = out.withColumn("_fault", reason)
    good = F.col("_fault").isNull()
    out = _settled(
        out, _reason=F.col("_fault"), _good=good,
        status=F.when(good, F.col("_status")),
        direction=F.when(good, F.col("_direction")),
        event_ms=F.when(good, millis),
    )
    out = out.withColumn("event_ts", F.timestamp_millis(F.col("event_ms")))
    return out.drop("_text", "_exact", "_parsed", "_j", "_status", "_direction", "_event_ts", "_ms", "_ets_dec", "_fault")


def decode_typed_events(df: DataFrame, value: str = "value", time_field: str = "rowtime") -> DataFrame:
    """Add ``_good``, ``_reason``, ``status``, ``direction`` and ``rowtime``.

    The value must be one strict JSON object.  ``time_field`` is optional
    (missing or null gives a null time); when present it must be a string
    ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` and is read as UTC, truncated to
    microseconds.  Other fields are ignored.
    """
    schema = TYPED_SCHEMA.replace("rowtime", time_field)
    text = utf8_text(F.col(value))
    out = df.withColumn("_text", text).withColumn("_exact", _keep_digits(F.col("_text")))
    out = _with_object(out, schema, STRICT_JSON)
    rt = F.col(f"_j.{time_field}")
    # A column of its own, since it is used more than once.
    out = out.withColumn("_iso", rt.rlike(ISO_UTC_PATTERN))
    matches = F.col("_iso")
    out = out.withColumn("_rowtime", F.when(matches, rt.try_cast("timestamp")))
    reason = (
        F.when(F.col("_j").isNull(), _no_object(F.col(value), "not one strict JSON object"))
        .when(rt.isNotNull() & ~matches, F.lit(f"{time_field} is not ISO-8601 UTC text"))
        .when(rt.isNotNull() & F.col("_rowtime").isNull(), F.lit(f"{time_field} is not a valid time"))
    )
    out = out.withColumn("_fault", reason)
    good = F.col("_fault").isNull()
    out = _settled(
        out, _reason=F.col("_fault"), _good=good,
        status=F.when(good, F.col("_j.status")),
        direction=F.when(good, F.col("_j.direction")),
        rowtime=F.when(good, F.col("_rowtime")),
    )
    return out.drop("_text", "_exact", "_parsed", "_j", "_iso", "_rowtime", "_fault")


def utc_text(ts: Column, pattern: str) -> Column:
    """Render a timestamp in UTC with a datetime pattern, whatever the session zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))
    return F.date_format(wall, pattern)


def iso_millis_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC, e.g. ``1970-01-01T00:00:01.500Z``."""
    return utc_text(ts, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def typed_event_json(status: Column, direction: Column, rowtime: Column) -> Column:
    """One typed message ``{"status":..,"direction":..,"rowtime":..}``.

    Fields in that order without spaces; null fields are written as ``null``
    rather than omitted; non-ASCII text is written as is.
    """
    return F.to_json(
        F.struct(status.alias("status"), direction.alias("direction"), iso_millis_utc(rowtime).alias("rowtime")),
        {"ignoreNullFields": "false"},
    )


def epoch_micros_ntz(column: str) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ column read as UTC wall time."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")


def epoch_millis_floor(micros: Column) -> Column:
    """Epoch milliseconds rounded down (towards the past) from micros."""
    return ((micros - F.pmod(micros, F.lit(1000))) / F.lit(1000)).cast("long")


def raw_event_json(status: Column, direction: Column, event_ms: Column) -> Column:
    """One raw message ``{"status":..,"direction":..,"event_ts":..}``."""
    return F.to_json(
        F.struct(status.alias("status"), direction.alias("direction"), event_ms.alias("event_ts")),
        {"ignoreNullFields": "false"},
    )
