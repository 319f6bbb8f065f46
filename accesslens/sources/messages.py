"""Read a topic's messages, values only, with a fixed schema.

Every reader returns the same columns: ``seq`` (the arrival key), the broker
partition, offset and append time, and the message text ``value``. Jobs never
see where messages came from, so a stored copy of a topic replays exactly
like the live topic.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.schema import MESSAGE_SCHEMA

MESSAGE_COLUMNS = [field.name for field in MESSAGE_SCHEMA.fields]


def spread(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread rows over ``min_partitions`` (by hash of ``seq``) when the input has fewer.

    Decoding is CPU-bound. A topic stored as a few large Parquet row groups
    would otherwise be decoded by a few tasks while the other cores idle; a
    large input already has plenty of splits and is left alone. Hashing the
    unique arrival key spreads evenly and, unlike a round-robin split, puts
    every row in the same place when a task is retried.
    """
    if df.isStreaming:
        return df.repartition(min_partitions, "seq")
    try:
        splits = df.rdd.getNumPartitions()
    except Exception:
        return df
    return df.repartition(min_partitions, "seq") if splits < min_partitions else df


def read_messages(spark: SparkSession, path: str, spread_to: int | None = None) -> DataFrame:
    """A stored topic (Parquet) as a batch DataFrame.

    With ``spread_to`` (for jobs that decode), a scan with fewer splits is
    spread over that many partitions.
    """
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(path).select(*MESSAGE_COLUMNS)
    return spread(messages, spread_to) if spread_to else messages


def stream_messages(
    spark: SparkSession,
    path: str,
    base_path: str | None = None,
    max_files_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> DataFrame:
    """A folder of Parquet message files as a stream, oldest file first.

    New files that appear in the folder become new micro-batches. ``path``
    may be a glob; a glob naming one file (``folder/{name.parquet}``) with
    ``base_path`` set to its folder streams that file alone. With
    ``min_partitions``, each micro-batch is spread by ``seq`` over that many
    partitions before decoding (for topics stored as few large files).
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("latestFirst", "false")
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    messages = reader.parquet(path).select(*MESSAGE_COLUMNS)
    return spread(messages, min_partitions) if min_partitions else messages


def kafka_options(
    servers: str,
    topic: str,
    starting_offsets: str | dict | None = None,
    extra: dict | None = None,
) -> dict:
    """Reader options for one topic.

    ``starting_offsets`` defaults to ``latest``: a job that runs for the first
    time on a live topic starts at its end. Afterwards the query's checkpoint
    holds the position, so a restart resumes where the job stopped. For a
    hand-over, pass explicit offsets per partition, as a dict
    ``{partition: offset}`` or as Kafka's JSON form.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic}
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps({topic: {str(p): int(o) for p, o in starting_offsets.items()}})
    options["startingOffsets"] = starting_offsets or "latest"
    options.update(extra or {})
    return options


# Arrival key of a Kafka record: broker time in milliseconds, the partition and
# the offset, side by side as decimal digits, which no long could hold. Records
# of one partition keep their order, and records of different partitions are
# ordered by append time, which is the best order a multi-partition topic has.
PARTITION_STEP = 10**19
TIME_STEP = 10**24


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Project Kafka's record schema to the message columns."""
    seq = F.expr(
        f"unix_millis(timestamp) * {TIME_STEP}BD + partition * {PARTITION_STEP}BD + offset"
    ).cast("decimal(38,0)")
    return records.select(
        seq.alias("seq"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("value").cast("string").alias("value"),
    )


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str | dict | None = None,
    stream: bool = True,
    extra: dict | None = None,
) -> DataFrame:
    """Subscribe to a topic and return its messages (values only).

    Needs the Spark Kafka connector on the classpath. Each Kafka partition is
    one Spark partition; for a topic with fewer partitions than cores, pass
    ``extra={"minPartitions": "<cores>"}`` so decoding uses every core.
    """
    options = kafka_options(servers, topic, starting_offsets, extra)
    if stream:
        reader = spark.readStream.format("kafka").options(**options)
    else:
        reader = spark.read.format("kafka").options(**options)
    try:
        records = reader.load()
    except Exception as error:
        if "kafka" in str(error).lower() and "data source" in str(error).lower():
            raise RuntimeError(
                "the Spark Kafka connector (spark-sql-kafka-0-10) is not on the classpath; "
                "add it with --packages or spark.jars.packages"
            ) from error
        raise
    return kafka_records_to_messages(records)
