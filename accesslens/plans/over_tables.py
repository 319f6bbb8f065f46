"""Every job and report of the library, run over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``log_messages``, ``access_archive``, ``insert_replies``, ``group_offsets``,
``consumer_groups``, one Parquet file or folder each) and returns the result
as a DataFrame. They are the entry points for replays, backfills and
audits, and the simplest way to see what each part of the library computes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import decode as dec
from accesslens.operators import envelopes as env
from accesslens.operators import receipts as rec
from accesslens.operators import backlog, networks, repair, shifts, templates, traffic, visits
from accesslens.operators import watermark as wm
from accesslens.operators.traffic import DEFAULT_WINDOW
from accesslens.plans.jobs import ArchiveJobSettings, CountJobSettings, archive, ip_counts
from accesslens.schema import ACCESS_SCHEMA, ARCHIVE_TABLE, COUNT_TABLE
from accesslens.session import cores, new_run_dir
from accesslens.sinks.tables import Target
from accesslens.sources import offsets
from accesslens.sources.messages import read_messages, stream_messages
from accesslens.streaming.jobs import await_all, start_archive_job, start_count_job

COUNT_GROUP = "log-count-group"
ARCHIVE_GROUP = "log-save-group"


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """One stored table of the folder."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_messages(spark, f"{tables}/log_messages.parquet")


def messages_to_decode(spark: SparkSession, tables: str) -> DataFrame:
    """The stored topic, spread over all cores when it has fewer splits (decoding is CPU-bound)."""
    return read_messages(spark, f"{tables}/log_messages.parquet", cores(spark))


def stored_topic_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The stored topic as a stream that delivers all of it in one micro-batch."""
    # A topic with enough splits is decoded where it is read, without a shuffle.
    few = messages(spark, tables).rdd.getNumPartitions() < cores(spark)
    # A file source lists a folder; the one-name glob selects the topic's file.
    return stream_messages(
        spark,
        f"{tables}/{{log_messages.parquet}}",
        base_path=tables,
        min_partitions=cores(spark) if few else None,
    )


def access_archive(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.schema(ACCESS_SCHEMA).parquet(f"{tables}/access_archive.parquet")


# Sources and decoding.


def log_source(spark: SparkSession, tables: str) -> DataFrame:
    """The topic's records, values only, nothing filtered."""
    return messages(spark, tables)


def drop_empty(spark: SparkSession, tables: str) -> DataFrame:
    """Messages with a non-null, non-empty value (``seq``, ``value``)."""
    return dec.drop_empty(messages(spark, tables)).select("seq", "value")


def decode_access_log(spark: SparkSession, tables: str) -> DataFrame:
    """Every non-empty message decoded, with its error code."""
    return dec.decode_messages(messages_to_decode(spark, tables)).select(*dec.DECODED_COLUMNS)


def client_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Client IP of every decoded request whose X-Forwarded-For names one."""
    return traffic.client_ips(dec.decode_messages(messages_to_decode(spark, tables)))


# The archive job.


def archive_job(spark: SparkSession, tables: str) -> DataFrame:
    """Typed rows of every message that decodes."""
    return archive(messages_to_decode(spark, tables))


def archive_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Messages the archive job cannot decode, with reason and raw text."""
    return dec.archive_rejects(dec.decode_messages(messages_to_decode(spark, tables), keep_value=True))


def archive_from_group_offsets(spark: SparkSession, tables: str, group: str = ARCHIVE_GROUP) -> DataFrame:
    """The archive job over what the archive consumer group has not read yet."""
    return archive(_unread(spark, tables, group, messages_to_decode(spark, tables)))


def archive_stream(spark: SparkSession, tables: str) -> DataFrame:
    """The streaming archive job replayed over the stored topic, read back."""
    run = new_run_dir(spark, "archive-stream")
    source = stored_topic_stream(spark, tables)
    settings = ArchiveJobSettings(
        output=Target.at(f"{run}/log_nginx_access_app"), rejects=Target.at(f"{run}/rejects")
    )
    await_all(start_archive_job(source, f"{run}/checkpoints", settings, available_now=True))
    return settings.output.read(spark)


# The count job.


def ip_count_job(spark: SparkSession, tables: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Requests per client IP per event-time window (default one minute)."""
    return ip_counts(messages_to_decode(spark, tables), window)


def ip_count_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Messages the count job cannot use, with reason and raw text."""
    return dec.count_rejects(dec.decode_messages(messages_to_decode(spark, tables), keep_value=True))


def reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Rejected messages of the count job per reason."""
    return dec.reject_summary(ip_count_rejects(spark, tables))


def ip_count_from_group_offsets(spark: SparkSession, tables: str, group: str = COUNT_GROUP) -> DataFrame:
    """The count job over what the count consumer group has not read yet."""
    return ip_counts(_unread(spark, tables, group, messages_to_decode(spark, tables)))


def ip_count_stream(spark: SparkSession, tables: str, delay: str = "0 seconds") -> DataFrame:
    """The streaming count job replayed over the stored topic, read back.

    The whole topic arrives as one micro-batch; the windows the final
    watermark has closed are appended, the newest ones stay open.
    """
    run = new_run_dir(spark, "count-stream")
    source = stored_topic_stream(spark, tables)
    settings = CountJobSettings(
        delay=delay,
        output=Target.at(f"{run}/{COUNT_TABLE}"),
        rejects=Target.at(f"{run}/rejects"),
        state_partitions=cores(spark),
    )
    await_all(start_count_job(source, f"{run}/checkpoints", settings, available_now=True))
    return settings.output.read(spark)


def ip_count_from_archive(spark: SparkSession, tables: str, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Per-client window counts (default one minute) backfilled from the typed archive."""
    return traffic.count_from_archive(access_archive(spark, tables), window)


def top_clients(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients of every UTC hour, from the count job's windows."""
    return traffic.top_clients(ip_count_job(spark, tables), k)


def hot_clients(spark: SparkSession, tables: str, threshold: int = 2) -> DataFrame:
    """Clients that exceed ``threshold`` requests in a minute, per UTC hour, for rate limiting."""
    return traffic.hot_clients(ip_count_job(spark, tables), threshold)


def status_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Requests per site, minute and status class, from the typed archive."""
    return traffic.status_mix(access_archive(spark, tables))


def client_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per client and UTC day: requests, active minutes, first and last seen, sites."""
    return traffic.client_activity(access_archive(spark, tables))


# Arrival-order clock.


def _decoded_and_buckets(spark: SparkSession, tables: str):
    buckets = wm.seq_buckets(messages(spark, tables), min_buckets=cores(spark))
    return dec.decode_messages(messages_to_decode(spark, tables)), buckets


def event_time_watermark(spark: SparkSession, tables: str, delay: str = "0 seconds") -> DataFrame:
    """Watermark after each timed message, in arrival order."""
    decoded, buckets = _decoded_and_buckets(spark, tables)
    return wm.event_time_watermark(decoded, buckets, delay)


def late_rows(spark: SparkSession, tables: str, delay: str = "0 seconds") -> DataFrame:
    """Requests a streaming count taking one message at a time drops as late."""
    decoded, buckets = _decoded_and_buckets(spark, tables)
    return wm.late_rows(decoded, buckets, delay)


def ip_count_per_row_watermark(spark: SparkSession, tables: str, delay: str = "0 seconds") -> DataFrame:
    """Per-client minute counts without late rows, windows the clock has closed."""
    decoded, buckets = _decoded_and_buckets(spark, tables)
    return wm.count_without_late_rows(decoded, buckets, delay)


def late_rows_by_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Requests dropped as late for each candidate watermark delay (0 s to 2 h)."""
    decoded, buckets = _decoded_and_buckets(spark, tables)
    return wm.late_rows_by_delay(decoded, buckets)


def count_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Closed client minutes whose live count lacks late requests, with their complete values."""
    decoded, buckets = _decoded_and_buckets(spark, tables)
    return repair.count_corrections(decoded, buckets)


# Visits, audience and response times.


def client_visits(spark: SparkSession, tables: str, gap: str = visits.DEFAULT_GAP) -> DataFrame:
    """Each client's visits, separated by pauses longer than ``gap``."""
    return visits.client_visits(dec.decode_messages(messages_to_decode(spark, tables)), gap)


def site_audience(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct and new clients per site and hour, from the archive and the topic together."""
    columns = ["timestamp", "domain", "xff"]
    live = archive(messages_to_decode(spark, tables)).select(*columns)
    return visits.site_audience(access_archive(spark, tables).select(*columns).union(live))


def upstream_latency(spark: SparkSession, tables: str) -> DataFrame:
    """Median, high percentiles and maximum of upstream response times per hour, site and page."""
    decoded = dec.decode_messages(messages_to_decode(spark, tables), extra=("upstream_response_time",))
    return visits.upstream_latency(decoded)


def traffic_shifts(spark: SparkSession, tables: str, penalty: float = 10) -> DataFrame:
    """Stretches of minutes between which a site's request rate changes, to date releases, campaigns and attacks."""
    return shifts.traffic_shifts(dec.decode_messages(messages_to_decode(spark, tables)), penalty)


def site_outages(spark: SparkSession, tables: str, min_requests: int = 5, percent: float = 35) -> DataFrame:
    """Stretches of minutes with many server errors, per site, with the clients and pages they hit."""
    return shifts.site_outages(dec.decode_messages(messages_to_decode(spark, tables)), min_requests, percent)


def heavy_networks(spark: SparkSession, tables: str, percent: float = 2) -> DataFrame:
    """Networks with much traffic beyond their heavy clients and subnetworks, per hour."""
    return networks.heavy_networks(ip_count_job(spark, tables), percent)


def page_templates(spark: SparkSession, tables: str, limit: int = 20) -> DataFrame:
    """Request addresses of the archive, grouped where they differ only in ids or search words."""
    return templates.page_templates(access_archive(spark, tables), limit)


# Archive projections.


def archive_dedup(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """The keyed archive without exact copies, also appended to the table ``output`` if given."""
    repaired = repair.archive_dedup(table(spark, tables, "archive_keyed"))
    if output:
        Target(output).append(repaired)
    return repaired


def access_entity(spark: SparkSession, tables: str) -> DataFrame:
    """Report projection of the archive (xff dropped, count/start/end at 0)."""
    return traffic.access_entity(access_archive(spark, tables))


def archive_client_ip(spark: SparkSession, tables: str) -> DataFrame:
    """Archived rows with the client IP derived from X-Forwarded-For."""
    return traffic.with_client_ip(access_archive(spark, tables))


# Consumer groups.


def resume_from_group_offsets(spark: SparkSession, tables: str, group: str = COUNT_GROUP) -> DataFrame:
    """Messages the group has not read yet, from its newest commits."""
    return _unread(spark, tables, group, messages(spark, tables))


def _unread(spark: SparkSession, tables: str, group: str, topic: DataFrame) -> DataFrame:
    return offsets.unread_messages(
        topic, table(spark, tables, "group_offsets"), table(spark, tables, "consumer_groups"), group
    )


def group_lag(spark: SparkSession, tables: str) -> DataFrame:
    """Position and backlog of every group in every partition it committed to."""
    return offsets.group_lag(table(spark, tables, "group_offsets"), messages(spark, tables))


def backlog_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """Position and backlog of every group and partition, minute by minute."""
    return backlog.backlog_over_time(table(spark, tables, "group_offsets"), messages(spark, tables))


# Insert path.


def encode_ip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows in wire JSON."""
    return env.encode_ip_counts(ip_count_job(spark, tables))


def encode_access_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Archive rows in wire JSON."""
    return env.encode_access_rows(archive_job(spark, tables))


def insert_envelopes(spark: SparkSession, tables: str, database: str = "logs", chunk: int = 1) -> DataFrame:
    """Count rows wrapped into insert requests of at most ``chunk`` rows."""
    return env.insert_envelopes(encode_ip_counts(spark, tables), COUNT_TABLE, database, chunk)


def insert_receipts(spark: SparkSession, tables: str) -> DataFrame:
    """Accepted or not, per logged insert request."""
    return rec.insert_receipts(table(spark, tables, "insert_replies"))


def insert_outcome_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Requests and rows per target table and outcome."""
    return rec.outcome_summary(insert_receipts(spark, tables))


def delivery_backlog(spark: SparkSession, tables: str, resend: str | None = None) -> DataFrame:
    """Rows delivered, to resend and never sent, per target table.

    With ``resend``, the rows to resend are appended to one Parquet folder per
    target table below that path.
    """
    receipts = insert_receipts(spark, tables)
    counts = ip_count_job(spark, tables).withColumn("minute", F.date_trunc("minute", "start"))
    outputs = {
        ARCHIVE_TABLE: (archive_job(spark, tables), ["seq"], "archive_request_rows"),
        COUNT_TABLE: (counts, ["remote_ip", "minute"], "count_request_rows"),
    }
    found = []
    for name, (rows, keys, carried) in outputs.items():
        rows = repair.with_delivery(rows, keys, table(spark, tables, carried), receipts, name)
        if resend:
            again = rows.filter(F.col("delivery") == repair.TO_RESEND).drop("delivery", "minute")
            Target.at(f"{resend}/{name}").append(again)
        found.append(repair.backlog(rows, name))
    return found[0].union(found[1])


# Reports that can be run by name (see ``python -m accesslens report``).
REPORTS = (
    "log_source", "drop_empty", "decode_access_log", "client_ip",
    "archive_job", "archive_rejects", "archive_from_group_offsets", "archive_stream",
    "ip_count_job", "ip_count_rejects", "reject_summary", "ip_count_from_group_offsets",
    "ip_count_stream", "ip_count_from_archive", "top_clients", "hot_clients", "status_mix", "client_activity",
    "event_time_watermark", "late_rows", "ip_count_per_row_watermark", "late_rows_by_delay",
    "access_entity", "archive_client_ip", "resume_from_group_offsets", "group_lag",
    "encode_ip_counts", "encode_access_rows", "insert_envelopes",
    "insert_receipts", "insert_outcome_summary", "delivery_backlog", "archive_dedup",
    "count_corrections", "client_visits", "site_audience", "upstream_latency",
    "backlog_over_time", "heavy_networks", "page_templates", "traffic_shifts", "site_outages",
)
