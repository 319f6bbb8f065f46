"""From raw messages to typed access-log rows, with the reason for every reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.functions.decode import (
    event_time,
    parse_message,
    parse_message_loose,
    plain_decimal,
    status_code,
)
from accesslens.schema import (
    ACCESS_COLUMNS,
    BAD_STATUS,
    BAD_TIMESTAMP,
    MALFORMED_JSON,
    MISSING_TIMESTAMP,
    WIRE_KEYS,
)

DECODED_COLUMNS = ["seq", *ACCESS_COLUMNS, "error"]


def drop_empty(messages: DataFrame) -> DataFrame:
    """Drop null and zero-length messages; blank text and broken JSON pass."""
    return messages.filter(F.col("value").isNotNull() & (F.col("value") != F.lit("")))


def decode_messages(messages: DataFrame, keep_value: bool = False, loose_keys: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode message text into the nine typed fields plus ``error``.

    ``error`` is ``malformed_json`` unless the text is one JSON object, else
    ``bad_timestamp`` if a non-empty event time is not a date, else
    ``bad_status`` if a non-empty status is not an integer, else null. Rows
    with an error carry nulls in every parsed column. Null and empty messages
    are dropped first.

    The message is parsed exactly once: the parsed struct is produced by a
    generator, which later filters on its fields cannot be pushed through, so
    the optimizer cannot copy the parser (or the event-time parsing) into
    every predicate. With ``loose_keys``, keys that differ only in case, ``_``
    or ``-`` are accepted too. ``extra`` names further keys to return as text. Decoding is CPU-bound: read stored topics with
    ``read_messages(..., spread_to=...)`` so that a topic with few splits is
    decoded by all cores.
    """
    parser = parse_message_loose if loose_keys else parse_message
    parsed = drop_empty(messages).select(
        "seq", "value", F.explode(F.array(parser(F.col("value"), extra))).alias("found")
    )
    parsed = parsed.select("seq", "value", F.size("found").alias("objects"), F.get("found", F.lit(0)).alias("j"))
    texts = [F.col("j").getField(key).alias(key) for key, _ in WIRE_KEYS]
    texts += [plain_decimal(F.col("j").getField(key), F.col("value"), key, loose_keys).alias(key) for key in extra]
    malformed = F.col("j").isNull() | (F.col("objects") != 1)
    # The typed fields are computed once, inside a second generator, so that
    # filters on the result see finished columns instead of re-deriving them.
    typed = parsed.select(
        F.inline(
            F.array(
                F.struct(
                    F.col("seq"),
                    F.col("value"),
                    malformed.alias("_malformed"),
                    *texts,
                    event_time(F.col("j").getField("@timestamp"), F.col("value"), loose_keys).alias("_timestamp"),
                    status_code(F.col("j").getField("status")).alias("_status"),
                )
            )
        )
    )
    error = (
        F.when(F.col("_malformed"), F.lit(MALFORMED_JSON))
        .when(_present(F.col("`@timestamp`")) & F.col("_timestamp").isNull(), F.lit(BAD_TIMESTAMP))
        .when(_present(F.col("status")) & F.col("_status").isNull(), F.lit(BAD_STATUS))
    )
    typed_names = {"timestamp": "_timestamp", "status": "_status"}
    fields = [
        F.when(F.col("error").isNull(), F.col(typed_names.get(name, f"`{key}`"))).alias(name)
        for key, name in WIRE_KEYS
    ]
    return typed.withColumn("error", error).select(
        "seq", *fields, "error", *extra, *(["value"] if keep_value else [])
    )


def _present(text: Column) -> Column:
    return text.isNotNull() & (text != F.lit(""))


def archive_rows(decoded: DataFrame) -> DataFrame:
    """Rows the archive job stores: decoded without error; null times allowed."""
    return decoded.filter(F.col("error").isNull()).select("seq", *ACCESS_COLUMNS)


def archive_rejects(decoded: DataFrame) -> DataFrame:
    """Messages the archive job cannot store, with the reason and raw text.

    Needs ``decode_messages(..., keep_value=True)``.
    """
    return decoded.filter(F.col("error").isNotNull()).select("seq", "error", "value")


def count_reject_reason(decoded: DataFrame) -> Column:
    """Why the count job cannot use a decoded row, or null if it can.

    A row without event time cannot be placed in a window, so on top of the
    decoding errors the count job rejects it as ``missing_timestamp``. Rows
    without a usable client IP are not rejects: they are ordinary traffic
    that is simply not counted.
    """
    return F.coalesce(
        F.col("error"), F.when(F.col("timestamp").isNull(), F.lit(MISSING_TIMESTAMP))
    )


def count_rejects(decoded: DataFrame) -> DataFrame:
    """Messages the count job rejects, with the reason and raw text.

    Needs ``decode_messages(..., keep_value=True)``.
    """
    return (
        decoded.withColumn("error", count_reject_reason(decoded))
        .filter(F.col("error").isNotNull())
        .select("seq", "error", "value")
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """Number of rejected messages per reason (only reasons that occur)."""
    return rejects.groupBy("error").agg(F.count(F.lit(1)).alias("messages"))


def fail_on_reject(decoded: DataFrame, reason: Column) -> DataFrame:
    """Stop the job at the first rejected message instead of quarantining it.

    The check runs on the executors as rows stream past; a reject raises an
    error naming the message's ``seq`` and the reason.
    """
    check = F.when(
        reason.isNotNull(),
        F.raise_error(F.concat(F.lit("rejected message seq="), F.col("seq").cast("string"), F.lit(": "), reason)),
    )
    return decoded.filter(check.isNull())
