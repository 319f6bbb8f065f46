"""Per-client request counts in event-time windows, and projections of the archive.

The count keeps, per client and window, how many requests there were and the
event times of the first and last request to *arrive* (by the arrival key
``seq``), not the earliest and latest event times: a window that received
requests at :30, :50 and :10, in that order, starts at :30 and ends at :10.

``min_by`` / ``max_by`` are ordinary aggregates with a fixed-size buffer, so
the aggregation is partial on the map side: a client that sends a third of
all traffic is folded to one row per window in every input partition before
the single shuffle on (window, client).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.client_ip import client_ip, usable_xff
from accesslens.schema import ACCESS_COLUMNS

DEFAULT_WINDOW = "1 minute"


def client_hits(decoded: DataFrame) -> DataFrame:
    """Requests that count: decoded without error, timed, with a usable client IP.

    Returns ``seq``, ``remote_ip`` and ``timestamp``, one row per request.
    """
    return decoded.filter(
        F.col("error").isNull() & F.col("timestamp").isNotNull() & usable_xff(F.col("xff"))
    ).select("seq", client_ip(F.col("xff")).alias("remote_ip"), "timestamp")


def count_by_client(hits: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Requests per client per tumbling event-time window, aligned to the epoch.

    ``start`` / ``end`` are the event times of the first / last request to
    arrive in the window. Works on a watermarked stream as well, where each
    window is emitted once, when the watermark passes its end.
    """
    return (
        hits.groupBy(F.window("timestamp", window).alias("window"), "remote_ip")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min_by("timestamp", "seq").alias("start"),
            F.max_by("timestamp", "seq").alias("end"),
        )
        .select("remote_ip", "count", "start", "end")
    )


def count_from_archive(archive: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Backfill per-client window counts from the typed archive.

    The archive keeps no arrival order, so ``start`` / ``end`` are the earliest
    and latest event times in the window. The stored ``remote_ip`` column is
    ignored; the client is derived from ``xff`` as in the live count. Repeated
    rows count each time, since a replayed insert cannot be told from a real
    repeat.
    """
    return (
        archive.filter(F.col("timestamp").isNotNull() & usable_xff(F.col("xff")))
        .select(client_ip(F.col("xff")).alias("remote_ip"), "timestamp")
        .groupBy(F.window("timestamp", window).alias("window"), "remote_ip")
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
        )
        .select("remote_ip", "count", "start", "end")
    )


def with_client_ip(archive: DataFrame) -> DataFrame:
    """Archived rows with ``client_ip`` derived from ``xff`` (null if unusable)."""
    return archive.select(*ACCESS_COLUMNS, client_ip(F.col("xff")).alias("client_ip"))


def client_ips(decoded: DataFrame) -> DataFrame:
    """``seq``, ``xff`` and ``remote_ip`` of every decoded request that names a client.

    The event time may be missing here.
    """
    return decoded.filter(F.col("error").isNull() & usable_xff(F.col("xff"))).select(
        "seq", "xff", client_ip(F.col("xff")).alias("remote_ip")
    )


def access_entity(archive: DataFrame, count=None, start=None, end=None) -> DataFrame:
    """Report projection: the access record without ``xff``, plus count, start and end.

    The report fields default to 0 in every row, the shape downstream reports
    expect from this projection; pass columns to fill them.
    """
    def _long(value):
        return (value if value is not None else F.lit(0)).cast("long")

    return archive.select(
        *[c for c in ACCESS_COLUMNS if c != "xff"],
        _long(count).alias("count"),
        _long(start).alias("start"),
        _long(end).alias("end"),
    )


def top_clients(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of every UTC hour, from per-client window counts.

    Returns ``hour``, ``rank`` (1 = busiest; ties broken by client IP),
    ``remote_ip``, ``requests`` in the hour, ``peak_per_window`` (largest
    single-window count) and ``active_windows``.

    Every task keeps only its own ``k`` busiest clients of each hour before the
    shuffle, so the final ranking of an hour sees at most ``k`` rows per task.
    """
    # Hours aligned to the epoch (UTC), whatever the session's time zone.
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("start") / 3600) * 3600)
    per_hour = counts.groupBy(hour.alias("hour"), "remote_ip").agg(
        F.sum("count").alias("requests"),
        F.max("count").alias("peak_per_window"),
        F.count(F.lit(1)).alias("active_windows"),
    )
    order = [F.col("requests").desc(), F.col("remote_ip").asc_nulls_last()]
    ranked = per_hour.withColumn("rank", F.row_number().over(Window.partitionBy("hour").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "hour", "rank", "remote_ip", "requests", "peak_per_window", "active_windows"
    )


def status_class(status: Column | str) -> Column:
    """``1xx`` to ``5xx`` for a valid HTTP status, ``unknown`` otherwise (null included)."""
    status = F.col(status) if isinstance(status, str) else status
    return F.when(
        status.between(100, 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))
    ).otherwise(F.lit("unknown"))


def status_mix(archive: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Requests per site (domain, case-folded), per window and per status class.

    Rows without an event time cannot be placed in a window and are left out;
    a missing domain is its own (null) site. The counts aggregate on the map
    side, so a busy site costs one row per window and class per task before
    the shuffle.
    """
    return (
        archive.filter(F.col("timestamp").isNotNull())
        .groupBy(
            F.lower("domain").alias("domain"),
            F.window("timestamp", window).alias("window"),
            status_class("status").alias("status_class"),
        )
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("domain", F.col("window.start").alias("minute"), "status_class", "requests")
    )


def client_activity(archive: DataFrame) -> DataFrame:
    """Per client and UTC day: requests, active minutes, first and last seen, sites.

    Clients come from ``xff`` as in the counts; rows without an event time or a
    usable header are left out. Sites are domains, case-folded; a missing
    domain is not a site. Distinct minutes and sites are counted by first
    reducing to one row per (client, day, minute, site) on the map side, so a
    very busy client never becomes one huge group.
    """
    day = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 86400) * 86400)
    minute = F.floor(F.unix_seconds("timestamp") / 60)
    slots = (
        archive.filter(F.col("timestamp").isNotNull() & usable_xff(F.col("xff")))
        .groupBy(
            client_ip(F.col("xff")).alias("remote_ip"),
            day.alias("day"),
            minute.alias("minute"),
            F.lower("domain").alias("site"),
        )
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return slots.groupBy("remote_ip", "day").agg(
        F.sum("requests").alias("requests"),
        F.count_distinct("minute").alias("active_minutes"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("site").alias("sites"),
    )


def hot_clients(counts: DataFrame, threshold: int) -> DataFrame:
    """Clients with more than ``threshold`` requests in a window, by UTC hour.

    ``excess`` is what a limit of ``threshold`` requests per window would have
    refused. One shuffle, on hour and client, after partial aggregation.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("start") / 3600) * 3600)
    hot = counts.filter(F.col("count") > threshold)
    return hot.groupBy(hour.alias("hour"), "remote_ip").agg(
        F.count(F.lit(1)).alias("hot_minutes"),
        F.max("count").alias("peak"),
        F.sum(F.col("count") - threshold).alias("excess"),
    )
