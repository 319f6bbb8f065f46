"""What went missing or came twice on the way to the tables, and how to mend it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.traffic import DEFAULT_WINDOW
from accesslens.operators.watermark import ArrivalBuckets, with_lateness

DELIVERED = "delivered"
TO_RESEND = "to_resend"
UNSENT = "unsent"


def archive_dedup(archive: DataFrame) -> DataFrame:
    """Archive rows with exact copies reduced to one.

    Rows that differ in any column stay, so two equal requests with their own
    arrival keys are kept.
    """
    return archive.distinct()


def with_delivery(
    rows: DataFrame, keys: list[str], carried: DataFrame, receipts: DataFrame, target_table: str
) -> DataFrame:
    """``rows`` with ``delivery``: delivered, to resend, or never sent.

    ``carried`` names the rows of each request by ``request_id`` and ``keys``;
    only requests logged for ``target_table`` count. One accepted request is
    enough, whatever came before or after it.
    """
    logged = receipts.filter(F.col("target_table") == target_table).select("request_id", "accepted")
    sent = carried.join(logged, "request_id").groupBy(*keys).agg(F.max("accepted").alias("_accepted"))
    delivery = F.when(F.col("_accepted"), DELIVERED).when(~F.col("_accepted"), TO_RESEND).otherwise(UNSENT)
    return rows.join(sent, keys, "left").withColumn("delivery", delivery).drop("_accepted")


def backlog(rows: DataFrame, target_table: str) -> DataFrame:
    """One row that counts the rows of a table by ``delivery``; they add up to ``rows``."""
    states = [F.count_if(F.col("delivery") == state).alias(state) for state in (DELIVERED, TO_RESEND, UNSENT)]
    return rows.agg(F.count(F.lit(1)).alias("rows"), *states).select(
        F.lit(target_table).alias("target_table"), "rows", DELIVERED, TO_RESEND, UNSENT
    )


def count_corrections(decoded: DataFrame, buckets: ArrivalBuckets, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Closed client windows whose live count lacks late requests, with their complete values.

    One pass counts each window with and without the requests that came late.
    """
    hits = with_lateness(decoded, buckets, "0 seconds", window)
    counts = hits.groupBy("window", "remote_ip").agg(
        F.count_if(~F.col("late")).alias("live_count"),
        F.count(F.lit(1)).alias("count"),
        F.min_by("timestamp", "seq").alias("start"),
        F.max_by("timestamp", "seq").alias("end"),
        F.max("final_watermark").alias("_final"),
    )
    short = counts.filter((F.col("window.end") <= F.col("_final")) & (F.col("live_count") < F.col("count")))
    return short.select("remote_ip", F.col("window.start").alias("minute"), "live_count", "count", "start", "end")


def corrected_counts(live: DataFrame, corrections: DataFrame) -> DataFrame:
    """A table of live minute counts with the corrections in place of the rows they complete.

    Every client minute appears once, and correcting the result again changes nothing.
    """
    minute = F.date_trunc("minute", "start")
    complete = corrections.select("remote_ip", "count", "start", "end", "minute")
    stay = live.withColumn("minute", minute).join(complete, ["remote_ip", "minute"], "left_anti")
    return stay.select(*live.columns).unionByName(complete.select(*live.columns))
