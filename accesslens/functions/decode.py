"""Lenient decoding of one access-log message.

Web servers write the log as JSON, but not always strictly: nginx escapes
bytes as ``\\xHH``, some writers leave keys unquoted or use single quotes, and
raw tabs occur inside strings. Field values are loosely typed as well: the
status may be a number or numeric text, and the event time may be epoch
milliseconds, ISO-8601 text with or without an offset, or a plain
``yyyy-MM-dd HH:mm:ss``.

Everything here is a Spark SQL expression, so decoding stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.schema import WIRE_KEYS

# Every key is read as text first; typing happens afterwards so that one badly
# typed field does not void the whole record.
RAW_SCHEMA = T.StructType(
    [T.StructField(key, T.StringType()) for key, _ in WIRE_KEYS]
)

JSON_OPTIONS = {
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}

# An nginx byte escape \xHH that is not itself escaped (preceded by an even
# number of backslashes), rewritten as the JSON escape \u00HH.
NGINX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9A-Fa-f]{2})"
JSON_ESCAPE = r"$1\\u00$2"

# Date text that ends in an explicit zone: an offset, Z, or a zone name after
# the time of day. Text without one is read as UTC.
ZONED_TIME = (
    r"[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]*)?)?\s*"
    r"([Zz]|[+-][0-9]{1,2}(:?[0-9]{2}){0,2}|[A-Za-z][A-Za-z0-9_/+:-]*)$"
)

# A time of day without a date, which a cast would place on the current day.
TIME_ALONE = r"^\s*[Tt]?[0-9]{1,2}:"

# Largest epoch millisecond accepted (either sign): the end of year 9999.
MAX_EPOCH_MILLIS = 253402300799999


def lenient_json_text(value: Column) -> Column:
    """Rewrite nginx ``\\xHH`` escapes as JSON ``\\u00HH`` escapes."""
    return F.when(
        F.instr(value, "\\x") > 0, F.regexp_replace(value, NGINX_ESCAPE, JSON_ESCAPE)
    ).otherwise(value)


def parse_message(value: Column, extra: tuple[str, ...] = ()) -> Column:
    """Parse message text into an array of its JSON objects, each a struct of text fields.

    The text is read as the inside of a JSON array, so text after the first
    object can't be missed: a good message gives exactly one struct. Broken text,
    arrays and scalars give null, ``null`` a null struct, blank text no struct.
    ``extra`` names further keys to read.
    """
    schema = T.StructType([*RAW_SCHEMA, *(T.StructField(key, T.StringType()) for key in extra)])
    return F.from_json(_as_array(value), T.ArrayType(schema), JSON_OPTIONS)


def _as_array(value: Column) -> Column:
    return F.concat(F.lit("["), lenient_json_text(value), F.lit("]"))


def normalized_key(key: Column | str) -> Column:
    """A key compared loosely: lower case, without ``_`` and ``-``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.translate(F.lower(key), "_-", "")


def parse_message_loose(value: Column, extra: tuple[str, ...] = ()) -> Column:
    """Parse message text like :func:`parse_message`, matching keys loosely.

    Keys that differ from the expected ones only in case, ``_`` or ``-``
    (``Remote-Addr`` for ``remote_addr``) are accepted; when several keys
    match, the first one in the message wins.
    """
    found = F.from_json(_as_array(value), T.ArrayType(T.MapType(T.StringType(), T.StringType())), JSON_OPTIONS)

    keys = [*(key for key, _ in WIRE_KEYS), *extra]

    def fields(entries: Column) -> Column:
        own = [F.get(F.map_values(F.map_filter(entries, _key_is(key))), 0).alias(key) for key in keys]
        return F.when(entries.isNotNull(), F.struct(*own))

    return F.transform(found, fields)


def _key_is(key: str):
    wanted = F.lit(key.replace("_", "").replace("-", "").lower())
    return lambda k, v: normalized_key(k) == wanted


def is_json_number(message: Column, key: str, loose_keys: bool = False) -> Column:
    """Whether a field was written as a JSON number, which its text does not tell.

    This reads the message a second time, so ask only for the rare texts where it matters.
    """
    fields = F.get(F.from_json(_as_array(message), "array<map<string, variant>>", JSON_OPTIONS), F.lit(0))
    own = F.map_values(F.map_filter(fields, _key_is(key) if loose_keys else lambda k, v: k == key))
    # Of equal keys the parser keeps the last value, the loose one the first.
    kind = F.schema_of_variant(F.try_element_at(own, F.lit(1 if loose_keys else -1)))
    return F.coalesce(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), F.lit(False))


def plain_decimal(text: Column, message: Column, key: str, loose_keys: bool = False) -> Column:
    """A field's text, with JSON numbers that the parser gave an exponent written as plain decimals."""
    number = text.rlike(r"^-?[0-9.]+E-?[0-9]+$") & is_json_number(message, key, loose_keys)
    plain = text.try_cast("double").try_cast("decimal(38,18)").cast("string")
    return F.when(number, F.coalesce(plain, text)).otherwise(text)


def event_time(text: Column, message: Column, loose_keys: bool = False) -> Column:
    """Typed event time, cut to the millisecond; null when absent or unreadable.

    Epoch milliseconds are accepted as a JSON number (also in decimal or
    exponent form) or as text of 9 to 13 digits. Date text may carry a zone;
    without one it means UTC, whatever the session's time zone. A time of day
    without a date is not an event time.
    """
    digits = text.rlike(r"^-?[0-9]+$")
    n_digits = F.length(F.regexp_replace(text, "-", ""))
    numeric = text.rlike(r"^-?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$")
    number_token = is_json_number(message, "@timestamp", loose_keys)
    as_number = F.when(digits, text.try_cast("bigint")).otherwise(F.floor(text.try_cast("double")))
    epoch_millis = F.when(
        (digits & n_digits.between(9, 13)) | (numeric & number_token),
        F.when(as_number.between(-MAX_EPOCH_MILLIS, MAX_EPOCH_MILLIS), as_number),
    )
    zoned_micros = F.unix_micros(text.try_cast("timestamp"))
    utc_micros = F.timestamp_diff(
        "MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), text.try_cast("timestamp_ntz")
    )
    micros = (
        F.when(numeric & epoch_millis.isNotNull(), epoch_millis * 1000)
        .when(text.rlike(ZONED_TIME), zoned_micros)
        .otherwise(utc_micros)
    )
    return F.when(~text.rlike(TIME_ALONE), F.timestamp_millis(F.floor(micros / 1000)))


def status_code(text: Column) -> Column:
    """HTTP status as an integer; null for empty or non-integer text."""
    return text.try_cast("int")
