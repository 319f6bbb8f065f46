"""Networks that send much traffic beyond their heavy clients and subnetworks."""

from __future__ import annotations

import ipaddress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from accesslens.operators.visits import utc_hour
from accesslens.session import new_run_dir

#: Prefix lengths from single addresses to large networks.
PREFIXES = {4: (32, 24, 16, 8), 6: (128, 64, 48, 32)}


def networks_of(text: str) -> list[str] | None:
    """The networks of an address, smallest first; null if the text is no address."""
    try:
        address = ipaddress.ip_address(text.strip(" "))
    except ValueError:
        return None
    if "%" in text:
        return None
    return [str(ipaddress.ip_network((address, bits), strict=False)) for bits in PREFIXES[address.version]]


@F.arrow_udf(ArrayType(StringType()))
def networks(addresses: pa.Array) -> pa.Array:
    return pa.array([networks_of(x.as_py()) for x in addresses], pa.list_(pa.string()))


def heavy_networks(counts: DataFrame, percent: float = 2) -> DataFrame:
    """Networks with at least ``percent`` of an hour's requests, heavy subnetworks aside.

    ``counts`` has ``remote_ip``, ``start`` (a time within the hour) and ``count``, as
    the count job writes them. ``own`` counts the requests of a network that come from
    none of its reported subnetworks, ``requests`` all of them. Clients whose text is no
    IP address take no part, and spellings of one IPv6 address count together.

    Requests are folded to one row a client and hour first, and each step up to
    larger networks folds them further.
    """
    clients = counts.groupBy(utc_hour("start").alias("hour"), "remote_ip").agg(F.sum("count").alias("requests"))
    clients = clients.withColumn("networks", networks("remote_ip")).filter("networks IS NOT NULL")
    left = clients.groupBy("hour", "networks").agg(F.sum("requests").alias("requests"))
    # Written once, since every level starts from it.
    path = new_run_dir(counts.sparkSession, "client-networks")
    left.withColumn("own", F.col("requests")).write.parquet(path)
    left = counts.sparkSession.read.parquet(path)
    totals = left.groupBy("hour").agg(F.sum("requests").alias("total"))
    found = None
    for level in range(4):
        # What is left of the path are the larger networks.
        upward = left.groupBy("hour", "networks").agg(F.sum("requests").alias("requests"), F.sum("own").alias("own"))
        judged = upward.join(totals, "hour").withColumn("heavy", F.col("own") * 100 >= F.col("total") * percent)
        heavy = judged.filter("heavy AND own > 0").select("hour", F.col("networks")[0].alias("network"), "requests", "own")
        found = found.union(heavy) if found else heavy
        rest = F.when(F.col("heavy"), 0).otherwise(F.col("own")).cast("long")
        left = judged.select("hour", F.slice("networks", 2, 3).alias("networks"), "requests", rest.alias("own"))
    return found
