"""Streaming count job and archive job.

Each job is one query per output with its own checkpoint folder, which holds
the source position (so a restart resumes at the next unread message, none
skipped and none read twice) and, for the count job, the open windows.

Count job: the watermark trails the greatest event time seen by ``delay``
(default 0 s). Every decoded, timed message moves it, including messages
without a usable client IP; a window is appended once, when the watermark
passes its end, and rows for windows already closed are dropped (Spark
reports them as ``numRowsDroppedByWatermark``).

Archive job: stateless; every decoded message is appended once, whatever its
event time.

Rejects are a separate query with a separate checkpoint, because they branch
off before the aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
import logging
from contextlib import contextmanager

from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from accesslens.functions.client_ip import client_ip, usable_xff
from accesslens.operators.decode import (
    archive_rejects,
    archive_rows,
    count_reject_reason,
    count_rejects,
    decode_messages,
    fail_on_reject,
)
from accesslens.operators.traffic import count_by_client
from accesslens.plans.jobs import ON_ERROR_FAIL, ArchiveJobSettings, CountJobSettings


def count_stream(messages: DataFrame, settings: CountJobSettings = CountJobSettings()) -> DataFrame:
    """The count job's windowed counts over a message stream (append mode)."""
    decoded = decode_messages(messages, loose_keys=settings.loose_keys)
    if settings.on_error == ON_ERROR_FAIL:
        decoded = fail_on_reject(decoded, count_reject_reason(decoded))
    timed = decoded.filter(F.col("error").isNull() & F.col("timestamp").isNotNull())
    clocked = timed.withWatermark("timestamp", settings.delay)
    # The watermark must see every timed row, also those without a client IP.
    # A filter that does not mention the event-time column would be pushed
    # below the watermark; the second term (never true here) keeps it above.
    hits = clocked.filter(usable_xff(F.col("xff")) | F.col("timestamp").isNull()).select(
        "seq", client_ip(F.col("xff")).alias("remote_ip"), "timestamp"
    )
    return count_by_client(hits, settings.window)


def archive_stream(messages: DataFrame, settings: ArchiveJobSettings = ArchiveJobSettings()) -> DataFrame:
    """The archive job's rows over a message stream."""
    decoded = decode_messages(messages, loose_keys=settings.loose_keys)
    if settings.on_error == ON_ERROR_FAIL:
        decoded = fail_on_reject(decoded, F.col("error"))
    return archive_rows(decoded)


@contextmanager
def _shuffle_partitions(spark, partitions: int | None):
    """Use ``partitions`` for queries started inside the block (a new checkpoint keeps it)."""
    if not partitions:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, previous)


def _trigger(writer, trigger: str | None):
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start_count_job(
    messages: DataFrame,
    checkpoint_root: str,
    settings: CountJobSettings = CountJobSettings(),
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the count query (and the rejects query unless failing on rejects).

    ``available_now`` processes what is there and stops (replays, tests);
    otherwise the queries trigger every ``settings.trigger``.
    """
    trigger = None if available_now else settings.trigger
    counts = (
        count_stream(messages, settings)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/counts")
    )
    with _shuffle_partitions(messages.sparkSession, settings.state_partitions):
        queries = [settings.output.start_stream(_trigger(counts, trigger))]
    if settings.on_error != ON_ERROR_FAIL:
        rejects = (
            count_rejects(decode_messages(messages, keep_value=True, loose_keys=settings.loose_keys))
            .writeStream.outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/rejects")
        )
        queries.append(settings.rejects.start_stream(_trigger(rejects, trigger)))
    return queries


def start_archive_job(
    messages: DataFrame,
    checkpoint_root: str,
    settings: ArchiveJobSettings = ArchiveJobSettings(),
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start the archive query (and its rejects query)."""
    trigger = None if available_now else settings.trigger
    rows = (
        archive_stream(messages, settings)
        .writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_root}/archive")
    )
    queries = [settings.output.start_stream(_trigger(rows, trigger))]
    if settings.on_error != ON_ERROR_FAIL:
        rejects = (
            archive_rejects(decode_messages(messages, keep_value=True, loose_keys=settings.loose_keys))
            .writeStream.outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root}/rejects")
        )
        queries.append(settings.rejects.start_stream(_trigger(rejects, trigger)))
    return queries


def await_all(queries: list[StreamingQuery], poll_seconds: float = 1.0) -> None:
    """Wait until every query has stopped.

    A job's queries live and die together: when one fails, the others are
    stopped and its error is raised, so a failing rejects query cannot go
    unnoticed behind a healthy count query (or the other way round).
    """
    try:
        while True:
            for query in queries:
                if query.exception() is not None:
                    raise query.exception()
            active = [query for query in queries if query.isActive]
            if not active:
                break
            active[0].awaitTermination(poll_seconds)
        for query in queries:
            if query.exception() is not None:
                raise query.exception()
    finally:
        for query in queries:
            if query.isActive:
                query.stop()


def dropped_late_rows(query: StreamingQuery) -> int:
    """Rows the query dropped because their window had already closed."""
    total = 0
    for progress in query.recentProgress:
        for op in progress["stateOperators"]:
            total += op["numRowsDroppedByWatermark"] or 0
    return total


class LateRowsReporter(StreamingQueryListener):
    """Logs, per micro-batch, the rows a query dropped because their window had closed.

    Register with ``spark.streams.addListener(LateRowsReporter())``.
    """

    def __init__(self, logger: logging.Logger | None = None):
        self.log = logger or logging.getLogger("accesslens.late_rows")

    def onQueryStarted(self, event):
        pass

    def onQueryProgress(self, event):
        progress = event.progress
        dropped = sum(op.numRowsDroppedByWatermark or 0 for op in progress.stateOperators)
        if dropped:
            self.log.warning(
                "query %s batch %s dropped %d late rows", progress.name or progress.id, progress.batchId, dropped
            )

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        pass
