"""Command line: run the count job or the archive job, chosen by name, or a report.

    python -m accesslens count   --messages PATH --output PATH_OR_TABLE [...]
    python -m accesslens archive --kafka-servers HOST:PORT --topic T --stream [...]
    python -m accesslens report NAME --tables FOLDER --output PATH
    python -m accesslens backfill --archive PATH_OR_TABLE [--output PATH_OR_TABLE]

With ``--handover-group``, a batch run reads only the stored messages the
group has not read yet, and a streaming run from Kafka starts where the
group stopped.

Batch mode reads a stored topic (Parquet) once. Stream mode reads a Kafka
topic (or a folder of Parquet message files) and runs until stopped, with
its checkpoint under ``--checkpoint`` (default: a folder under
``spark.checkpoint.dir`` named after the job).
"""

from __future__ import annotations

import argparse
import inspect

from accesslens.plans.jobs import (
    ON_ERROR_FAIL,
    ON_ERROR_QUARANTINE,
    ArchiveJobSettings,
    CountJobSettings,
    run_archive_job,
    run_count_job,
)
from accesslens.schema import ARCHIVE_REJECTS_TABLE, ARCHIVE_TABLE, COUNT_REJECTS_TABLE, COUNT_TABLE
from accesslens.session import build_session, cores
from accesslens.sinks.tables import Target
from accesslens.sources.messages import read_kafka, read_messages, stream_messages
from accesslens.sources.offsets import handover_offsets, unread_messages
from accesslens.operators.envelopes import encode_access_rows, encode_ip_counts
from accesslens.sinks.http import HttpSettings, HttpTarget
from accesslens.streaming.jobs import LateRowsReporter, await_all, start_archive_job, start_count_job

DEFAULTS = {
    "count": (COUNT_TABLE, COUNT_REJECTS_TABLE),
    "archive": (ARCHIVE_TABLE, ARCHIVE_REJECTS_TABLE),
}


def _target(value: str) -> Target:
    return Target.at(value) if "/" in value else Target(value)


def parse_args(argv=None):
    parser = argparse.ArgumentParser(prog="accesslens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(DEFAULTS))
    parser.add_argument("--messages", help="stored topic: Parquet file or folder of message files")
    parser.add_argument("--kafka-servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic")
    parser.add_argument("--starting-offsets", default="latest", help="first run only: latest, earliest or JSON")
    parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE",
        help="further reader option, such as kafka.security.protocol=SSL or maxOffsetsPerTrigger=100000",
    )
    parser.add_argument("--stream", action="store_true", help="run as a streaming query")
    parser.add_argument("--available-now", action="store_true", help="stream what is there, then stop")
    parser.add_argument("--output", help="table name, or a path (contains /) for Parquet")
    parser.add_argument("--rejects", help="rejects table name or path")
    parser.add_argument("--on-error", choices=[ON_ERROR_QUARANTINE, ON_ERROR_FAIL], default=ON_ERROR_QUARANTINE)
    parser.add_argument("--loose-keys", action="store_true", help="accept keys differing only in case, _ or -")
    parser.add_argument("--window", default="1 minute")
    parser.add_argument("--delay", default="0 seconds")
    parser.add_argument("--trigger", default="5 seconds")
    parser.add_argument("--checkpoint", help="checkpoint folder of the streaming job")
    parser.add_argument("--state-partitions", type=int, help="partitions of the window state (first run only)")
    parser.add_argument("--handover-group", help="first run only: start where this consumer group stopped")
    parser.add_argument("--group-offsets", help="stored offset commits (Parquet) for --handover-group")
    parser.add_argument("--consumer-groups", help="stored consumer groups (Parquet) for --handover-group")
    parser.add_argument(
        "--partitions", type=int, help="number of topic partitions (uncommitted ones use the reset policy)"
    )
    parser.add_argument("--http-url", help="deliver the output to this HTTP insert endpoint instead of a table")
    parser.add_argument("--database", default="default", help="database named in each insert request")
    parser.add_argument("--chunk", type=int, default=1, help="rows per insert request")
    parser.add_argument("--token-env", default="ACCESSLENS_TOKEN", help="environment variable holding the bearer token")
    parser.add_argument("--account-env", default="ACCESSLENS_ACCOUNT", help="environment variable holding the account")
    parser.add_argument(
        "--password-env", default="ACCESSLENS_PASSWORD", help="environment variable holding the password"
    )
    return parser.parse_args(argv)


def default_checkpoint(spark, job: str) -> str:
    """The folder that a restarted streaming job finds again: under the one that ``spark.checkpoint.dir`` names."""
    folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        raise SystemExit("a streaming job needs --checkpoint, or a shared folder in spark.checkpoint.dir, to restart from")
    return f"{folder.rstrip('/')}/accesslens-{job}-job"


def _http_target(args, table: str) -> HttpTarget:
    import os

    settings = HttpSettings(
        url=args.http_url,
        token=os.environ.get(args.token_env),
        account=os.environ.get(args.account_env),
        password=os.environ.get(args.password_env),
    )
    encode = encode_ip_counts if args.job == "count" else encode_access_rows
    return HttpTarget(settings, table, args.database, encode, args.chunk)


def run_report(argv) -> None:
    """Run one report of :mod:`accesslens.plans.over_tables` and write it as Parquet."""
    from accesslens.plans import over_tables

    names = sorted(n for n in over_tables.REPORTS)
    parser = argparse.ArgumentParser(prog="accesslens report")
    parser.add_argument("name", choices=names)
    parser.add_argument("--tables", required=True, help="folder of stored tables")
    parser.add_argument("--output", required=True, help="Parquet folder to write (must not exist)")
    parser.add_argument(
        "--param", action="append", default=[], metavar="NAME=VALUE",
        help="report parameter, e.g. delay='30 seconds', k=20 or group=log-save-group",
    )
    args = parser.parse_args(argv)
    report = getattr(over_tables, args.name)
    params = {}
    for item in args.param:
        name, _, value = item.partition("=")
        default = inspect.signature(report).parameters[name].default
        params[name] = type(default)(value) if default is not None else value
    spark = build_session(app_name=f"accesslens-{args.name}")
    report(spark, args.tables, **params).write.parquet(args.output)


def run_backfill_command(argv) -> None:
    """Count requests per client and minute from the typed archive and append them."""
    from accesslens.plans.jobs import run_backfill
    from accesslens.schema import ACCESS_SCHEMA

    parser = argparse.ArgumentParser(prog="accesslens backfill")
    parser.add_argument("--archive", required=True, help="archive table name, or a Parquet path")
    parser.add_argument("--output", default=COUNT_TABLE, help="table name, or a path (contains /)")
    parser.add_argument("--window", default="1 minute")
    args = parser.parse_args(argv)
    spark = build_session(app_name="accesslens-backfill")
    archive = _target(args.archive)
    rows = spark.read.schema(ACCESS_SCHEMA).parquet(archive.path) if archive.path else spark.table(archive.name)
    run_backfill(rows, _target(args.output), args.window)


def main(argv=None) -> None:
    import sys

    argv = list(sys.argv[1:] if argv is None else argv)
    if argv[:1] == ["report"]:
        run_report(argv[1:])
        return
    if argv[:1] == ["backfill"]:
        run_backfill_command(argv[1:])
        return
    args = parse_args(argv)
    spark = build_session(app_name=f"accesslens-{args.job}")
    output_name, rejects_name = DEFAULTS[args.job]
    output = _http_target(args, args.output or output_name) if args.http_url else _target(args.output or output_name)
    rejects = _target(args.rejects or rejects_name)
    if args.job == "count":
        settings = CountJobSettings(
            args.window, args.delay, output, rejects, args.on_error, args.trigger, args.state_partitions,
            args.loose_keys,
        )
        run_batch, start_stream = run_count_job, start_count_job
    else:
        settings = ArchiveJobSettings(output, rejects, args.on_error, args.trigger, args.loose_keys)
        run_batch, start_stream = run_archive_job, start_archive_job

    extra = dict(option.split("=", 1) for option in args.kafka_option)
    if args.stream and args.handover_group and not args.kafka_servers:
        raise SystemExit("--handover-group starts a Kafka stream or a batch over stored messages, not a stream of files")
    if not args.stream:
        if args.kafka_servers:
            starting = "earliest" if args.starting_offsets == "latest" else args.starting_offsets
            run_batch(read_kafka(spark, args.kafka_servers, args.topic, starting, stream=False, extra=extra), settings)
            return
        messages = read_messages(spark, args.messages, cores(spark))
        if args.handover_group:
            messages = unread_messages(
                messages,
                spark.read.parquet(args.group_offsets),
                spark.read.parquet(args.consumer_groups),
                args.handover_group,
            )
        run_batch(messages, settings)
        return
    if args.kafka_servers:
        starting = args.starting_offsets
        if args.handover_group:
            starting = handover_offsets(
                spark.read.parquet(args.group_offsets),
                spark.read.parquet(args.consumer_groups),
                args.handover_group,
                args.topic,
                list(range(args.partitions)) if args.partitions else None,
            )
        source = read_kafka(spark, args.kafka_servers, args.topic, starting, extra=extra)
    else:
        source = stream_messages(spark, args.messages)
    checkpoint = args.checkpoint or default_checkpoint(spark, args.job)
    listener = LateRowsReporter()
    spark.streams.addListener(listener)
    try:
        await_all(start_stream(source, checkpoint, settings, available_now=args.available_now))
    finally:
        spark.streams.removeListener(listener)


if __name__ == "__main__":
    main()
