"""How clients use the sites: visits, audience per hour, and slow pages.

Each report first folds requests to one row per small group, partly before the
shuffle, so that a client, site or page with a large share of all requests
never lands in one task row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.client_ip import client_ip, usable_xff
from accesslens.operators.watermark import interval, timed_rows

DEFAULT_GAP = "30 minutes"


def utc_hour(time: str) -> Column:
    """Start of the UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / 3600) * 3600)


def client_visits(decoded: DataFrame, gap: str = DEFAULT_GAP) -> DataFrame:
    """One row per visit: a client's requests without a pause longer than ``gap``.

    ``entry_url`` and ``exit_url`` belong to the first and last request by event
    time (ties by ``seq``); ``pages`` counts distinct URLs.

    Time is cut into slots as long as the gap. Two requests of a client in one
    slot always belong together, so visits are made of whole slots, and only
    the few slots of each client have to be put in order.
    """
    hits = timed_rows(decoded).filter(usable_xff(F.col("xff")))
    gap_ms = F.unix_millis(F.timestamp_millis(F.lit(0)) + interval(gap))
    slot = F.floor(F.unix_millis("timestamp") / F.greatest(gap_ms, F.lit(1)))
    moment = F.struct("timestamp", "seq")
    seen = hits.groupBy(client_ip(F.col("xff")).alias("remote_ip"), slot.alias("slot"), "url").agg(
        F.count(F.lit(1)).alias("requests"), F.min(moment).alias("first"), F.max(moment).alias("last")
    )
    slots = seen.groupBy("remote_ip", "slot").agg(
        F.min("first.timestamp").alias("start"), F.max("last.timestamp").alias("end")
    )
    in_order = Window.partitionBy("remote_ip").orderBy("slot")
    pause = F.unix_millis("start") - F.unix_millis(F.lag("end").over(in_order))
    opens = slots.withColumn("opens", F.when(F.coalesce(pause > gap_ms, F.lit(True)), F.col("start")))
    visits = opens.select("remote_ip", "slot", F.max("opens").over(in_order).alias("start"))
    return (
        seen.join(visits, ["remote_ip", "slot"])
        .groupBy("remote_ip", "start", "url")
        .agg(F.sum("requests").alias("requests"), F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("remote_ip", "start")
        .agg(
            F.max("last.timestamp").alias("end"),
            F.sum("requests").alias("requests"),
            F.count("url").alias("pages"),
            F.min_by("url", "first").alias("entry_url"),
            F.max_by("url", "last").alias("exit_url"),
        )
    )


def site_audience(requests: DataFrame) -> DataFrame:
    """Distinct clients per site and UTC hour, and how many of them are new to the site.

    ``requests`` has ``timestamp``, ``domain`` and ``xff``. Sites are domains,
    case-folded. Repeated requests change nothing.
    """
    usable = F.col("timestamp").isNotNull() & F.col("domain").isNotNull() & usable_xff(F.col("xff"))
    visitors = requests.filter(usable).groupBy(
        F.lower("domain").alias("site"), client_ip(F.col("xff")).alias("client")
    )
    # A client's hours at one site are few, however many requests it sends.
    hours = visitors.agg(F.collect_set(utc_hour("timestamp")).alias("hours"))
    hours = hours.select("site", F.array_min("hours").alias("first"), F.explode("hours").alias("hour"))
    return hours.groupBy("site", "hour").agg(
        F.count(F.lit(1)).alias("clients"), F.count_if(F.col("hour") == F.col("first")).alias("new_clients")
    )


def response_millis(seconds: Column) -> Column:
    """Whole milliseconds of a plain decimal number of seconds given as text, else null."""
    # Digits are cut as text, since a double could round 0.29 down to 289 ms.
    whole, part = (F.regexp_extract(seconds, r"^([0-9]+)(?:\.([0-9]+))?$", k) for k in (1, 2))
    return F.when(whole != "", F.concat(whole, F.rpad(F.substring(part, 1, 3), 3, "0")).try_cast("bigint"))


def upstream_latency(decoded: DataFrame) -> DataFrame:
    """Upstream response times per UTC hour, site and page: exact percentiles and maximum.

    ``decoded`` needs the extra column ``upstream_response_time``. A percentile
    is the smallest time that enough requests do not exceed. Requests are folded
    to one row per distinct millisecond before they are ranked.
    """
    page = ["hour", "domain", "url"]
    times = timed_rows(decoded).select(
        utc_hour("timestamp").alias("hour"),
        F.lower("domain").alias("domain"),
        "url",
        response_millis(F.col("upstream_response_time")).alias("ms"),
    )
    counts = times.filter("ms IS NOT NULL").groupBy(*page, "ms").agg(F.count(F.lit(1)).alias("n"))
    ranked = counts.select(
        "*",
        F.sum("n").over(Window.partitionBy(*page).orderBy("ms")).alias("up_to"),
        F.sum("n").over(Window.partitionBy(*page)).alias("all"),
    )
    percentiles = [
        F.min(F.when(F.col("up_to") * 100 >= F.col("all") * p, F.col("ms"))).alias(f"p{p}_ms") for p in (50, 95, 99)
    ]
    return ranked.groupBy(*page).agg(F.sum("n").alias("requests"), *percentiles, F.max("ms").alias("max_ms"))
