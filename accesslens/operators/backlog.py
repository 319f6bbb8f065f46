"""How far each consumer group was behind, minute by minute."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Offsets are read in blocks of so many bits, so no task sorts more than a block at once.
OFFSET_BITS = 16
#: Bits of a minute's number since 1970.
MINUTE_BITS = 27


def minute_number(time: str) -> Column:
    return F.floor(F.unix_seconds(time) / 60)


def committed_positions(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Each group's position at the end of every minute in which it committed or its partition got a message."""
    key = ["group_id", "kafka_partition"]
    newest = F.max(F.struct("committed_at", "committed_offset"))["committed_offset"]
    own = commits.groupBy(*key, minute_number("committed_at").alias("minute")).agg(newest.alias("position"))
    since = own.groupBy(key).agg(F.min("minute").alias("since"))
    busy = messages.select("kafka_partition", minute_number("kafka_ts").alias("minute")).distinct()
    others = since.join(busy, "kafka_partition").filter("minute >= since").select(*key, "minute")
    in_order = Window.partitionBy(key).orderBy("minute")
    carried = F.last("position", ignorenulls=True).over(in_order)
    return own.join(others, [*key, "minute"], "full").withColumn("position", carried)


def messages_by_position(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages counted by minute and the last position at or before them, with their ``oldest`` time.

    A block of offsets stands for itself where no position lies before a message in it.
    """
    block = F.shiftright("offset", OFFSET_BITS)
    nothing = F.lit(None).cast("timestamp")
    marks = positions.select("kafka_partition", F.col("position").alias("offset"), nothing.alias("kafka_ts"), F.col("position").alias("mark"))
    rows = messages.select("kafka_partition", F.col("kafka_offset").alias("offset"), "kafka_ts", F.lit(None).cast("long").alias("mark"))
    rows = rows.union(marks.distinct()).withColumn("block", block)
    # A mark comes before the message with the same offset.
    in_order = Window.partitionBy("kafka_partition", "block").orderBy("offset", F.col("mark").isNull())
    mark = F.coalesce(F.last("mark", ignorenulls=True).over(in_order), F.shiftleft("block", OFFSET_BITS))
    found = rows.withColumn("position", mark).filter("kafka_ts IS NOT NULL")
    return found.groupBy("kafka_partition", minute_number("kafka_ts").alias("minute"), "position").agg(
        F.count(F.lit(1)).alias("messages"), F.min("kafka_ts").alias("oldest")
    )


def backlog_over_time(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Each group's position and backlog per partition, at the end of every minute that changed them.

    ``backlog`` counts the messages appended by then at or behind the position, and
    ``oldest`` is the earliest append time among them. Append times need not follow
    offsets, so this counts in two directions at once: all minutes up to one fall into
    at most one block of each power of two, and within a block a running sum goes from
    high offsets to low ones. Messages are folded to a few rows a minute before that.
    """
    key = ["group_id", "kafka_partition", "minute"]
    asked = committed_positions(commits, messages)
    counts = messages_by_position(messages, asked)
    levels = F.sequence(F.lit(0), F.lit(MINUTE_BITS))
    none = {"group_id": "string", "messages": "long", "oldest": "timestamp"}
    # Minutes before the end of minute m: one block for each bit set in m + 1.
    end = F.col("minute") + 1
    asked = asked.withColumn("level", F.explode(F.filter(levels, lambda k: F.call_function("getbit", end, k) == 1)))
    asked = asked.withColumn("block", F.expr("shiftright(minute + 1, level) - 1"))
    counts = counts.withColumn("level", F.explode(levels)).withColumn("block", F.expr("shiftright(minute, level)"))
    columns = ["kafka_partition", "level", "block", "position", "minute"]
    both = asked.select("group_id", *columns, *[F.lit(None).cast(none[c]).alias(c) for c in ("messages", "oldest")]).union(
        counts.select(F.lit(None).cast("string"), *columns, "messages", "oldest")
    )
    behind = Window.partitionBy("kafka_partition", "level", "block").orderBy(F.desc("position"), F.col("messages").isNull())
    behind = behind.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = both.withColumns({"behind": F.sum("messages").over(behind), "first": F.min("oldest").over(behind)})
    found = both.filter("messages IS NULL").groupBy(*key, "position")
    found = found.agg(F.coalesce(F.sum("behind"), F.lit(0)).alias("backlog"), F.min("first").alias("oldest"))
    return found.select(*key[:2], F.timestamp_seconds(F.col("minute") * 60).alias("minute"), "position", "backlog", "oldest")
