"""Consumer-group positions: where each job resumes and how far behind it is.

A group commits its position many times per partition; the newest commit
counts. "Newest" is the greatest commit time, ties broken by the greater
offset; commit ids carry no order. A committed offset is the next one the
group reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_commits(group_offsets: DataFrame) -> DataFrame:
    """One row per (group, partition): the newest committed offset and its time."""
    newest = F.max(F.struct("committed_at", "committed_offset"))
    return (
        group_offsets.groupBy("group_id", "kafka_partition")
        .agg(newest.alias("n"))
        .select(
            "group_id",
            "kafka_partition",
            F.col("n.committed_offset").alias("committed_offset"),
            F.col("n.committed_at").alias("committed_at"),
        )
    )


def reset_policy(consumer_groups: DataFrame, group: str) -> str | None:
    """The start position of a group without commits: ``earliest``, ``latest`` or None."""
    rows = (
        consumer_groups.filter(F.col("group_id") == F.lit(group))
        .select("auto_offset_reset")
        .limit(1)
        .collect()
    )
    return rows[0][0] if rows else None


def unread_messages(
    messages: DataFrame,
    group_offsets: DataFrame,
    consumer_groups: DataFrame,
    group: str,
) -> DataFrame:
    """Messages the group has not read yet, unchanged.

    In a partition where the group has committed, those at or after its
    position. In a partition without a commit, all messages if the group's
    reset policy is ``earliest``, none otherwise (``latest``, unset, or an
    unknown group).
    """
    newest = newest_commits(group_offsets.filter(F.col("group_id") == F.lit(group)))
    # One position per partition of the topic: as literals they reach the scan.
    positions = {row.kafka_partition: row.committed_offset for row in newest.collect()}
    from_start = reset_policy(consumer_groups, group) == "earliest"
    if not positions:
        return messages.filter(F.lit(from_start))
    partition, offset = F.col("kafka_partition"), F.col("kafka_offset")
    position = F.create_map(*[F.lit(x) for item in positions.items() for x in item])[partition]
    committed = partition.isin(*positions)
    may_be_unread = offset >= min(positions.values())
    may_be_unread = may_be_unread | ~committed if from_start else may_be_unread & committed
    return messages.filter(may_be_unread & F.coalesce(offset >= position, F.lit(from_start)))


def group_lag(group_offsets: DataFrame, messages: DataFrame) -> DataFrame:
    """Position and backlog of every group in every partition it committed to.

    ``lag`` is the number of messages at or after the position. Each message is
    counted once, under the last position it has reached in its partition; the
    few counts are then added up for every group. The broadcast has one row per
    partition of the topic, with an offset for each of its groups.
    """
    positions = newest_commits(group_offsets)
    stops = positions.groupBy("kafka_partition").agg(F.collect_set("committed_offset").alias("stops"))
    reached = F.array_max(F.filter("stops", lambda stop: stop <= F.col("kafka_offset")))
    counts = (
        messages.select("kafka_partition", "kafka_offset")
        .join(F.broadcast(stops), "kafka_partition")
        .groupBy("kafka_partition", reached.alias("reached"))
        .agg(F.count(F.lit(1)).alias("messages"))
    )
    behind = (
        positions.join(counts, "kafka_partition")
        .filter(F.col("reached") >= F.col("committed_offset"))
        .groupBy("group_id", "kafka_partition")
        .agg(F.sum("messages").alias("lag"))
    )
    return (
        positions.join(behind, ["group_id", "kafka_partition"], "left")
        .select(
            "group_id",
            "kafka_partition",
            "committed_offset",
            "committed_at",
            F.coalesce(F.col("lag"), F.lit(0)).cast("long").alias("lag"),
        )
    )


# Kafka's markers for "earliest" and "latest" in per-partition starting offsets.
EARLIEST_OFFSET = -2
LATEST_OFFSET = -1


def handover_offsets(
    group_offsets: DataFrame,
    consumer_groups: DataFrame,
    group: str,
    topic: str,
    partitions: list[int] | None = None,
) -> dict[int, int]:
    """Per-partition starting offsets that continue where ``group`` stopped.

    Pass the result as ``starting_offsets`` to :func:`read_kafka` for the
    first run of a job that takes over from the group; afterwards the job's
    checkpoint holds its position. Partitions in ``partitions`` without a
    commit start at the group's reset policy (earliest, otherwise latest).
    The result has one entry per partition of the topic, so it is collected.
    """
    newest = newest_commits(
        group_offsets.filter((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
    )
    offsets = {row.kafka_partition: row.committed_offset for row in newest.collect()}
    fallback = EARLIEST_OFFSET if reset_policy(consumer_groups, group) == "earliest" else LATEST_OFFSET
    for partition in partitions or []:
        offsets.setdefault(partition, fallback)
    return dict(sorted(offsets.items()))
