"""Batch jobs writing their tables, failing on rejects, and the Kafka projection."""

import datetime as dt

import pytest

from accesslens.plans.jobs import ArchiveJobSettings, CountJobSettings, run_archive_job, run_count_job
from accesslens.sinks.tables import Target
from accesslens.sources.messages import kafka_options, kafka_records_to_messages
from tests.conftest import messages_df
from tests.test_decode import GOLDEN


def test_count_job_appends_counts_and_rejects(spark, scratch):
    settings = CountJobSettings(output=Target.at(f"{scratch}/counts"), rejects=Target.at(f"{scratch}/rejects"))
    run_count_job(messages_df(spark, GOLDEN), settings)
    assert settings.output.read(spark).count() == 4
    assert settings.rejects.read(spark).count() == 5
    run_count_job(messages_df(spark, GOLDEN), settings)
    assert settings.output.read(spark).count() == 8


def test_catalog_table_is_created_when_missing(spark):
    settings = ArchiveJobSettings(output=Target("archive_test_table"), rejects=Target("archive_test_rejects"))
    run_archive_job(messages_df(spark, GOLDEN), settings)
    assert spark.table("archive_test_table").count() == 9
    assert spark.table("archive_test_rejects").count() == 4


def test_on_error_fail_stops_at_a_reject(spark, scratch):
    settings = CountJobSettings(output=Target.at(f"{scratch}/counts"), on_error="fail")
    with pytest.raises(Exception, match="rejected message"):
        run_count_job(messages_df(spark, GOLDEN), settings)
    run_count_job(messages_df(spark, GOLDEN[:9]), settings)
    assert settings.output.read(spark).count() == 4


def test_kafka_records_project_to_messages(spark):
    t = dt.datetime(2026, 3, 2, 0, 0, 1)
    records = spark.createDataFrame(
        [(None, b'{"xff":"a"}', "nginx-access-log", 1, 41, t, 0), (None, b"x", "nginx-access-log", 0, 7, t, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    rows = kafka_records_to_messages(records).orderBy("seq").collect()
    assert [(r.kafka_partition, r.kafka_offset, r.value) for r in rows] == [(0, 7, "x"), (1, 41, '{"xff":"a"}')]
    assert len({r.seq for r in rows}) == 2


def test_kafka_options():
    assert kafka_options("b:9092", "t")["startingOffsets"] == "latest"
    explicit = kafka_options("b:9092", "t", {0: 5, 1: 9})
    assert explicit["subscribe"] == "t" and explicit["startingOffsets"] == '{"t": {"0": 5, "1": 9}}'


def test_command_line_runs_a_job_by_name(spark, scratch, test_data_dir):
    from accesslens.__main__ import main

    messages = f"{test_data_dir}/sf0.001/log_messages.parquet"
    main(["archive", "--messages", messages, "--output", f"{scratch}/archive", "--rejects", f"{scratch}/rejects"])
    archived = spark.read.parquet(f"{scratch}/archive").count()
    rejected = spark.read.parquet(f"{scratch}/rejects").count()
    decoded = spark.read.parquet(messages).filter("value IS NOT NULL AND value <> ''").count()
    assert archived + rejected == decoded


def test_late_rows_reporter_logs_drops(spark, scratch, caplog):
    from accesslens.streaming.jobs import LateRowsReporter
    from tests.test_streaming import FILES, _count_settings, _write_file
    from accesslens.sources.messages import stream_messages
    from accesslens.streaming.jobs import await_all, start_count_job

    reporter = LateRowsReporter()
    spark.streams.addListener(reporter)
    try:
        topic, settings, seq = f"{scratch}/topic", _count_settings(scratch), 0
        for evs in FILES:
            seq = _write_file(spark, topic, seq, evs)
        with caplog.at_level("WARNING", logger="accesslens.late_rows"):
            source = stream_messages(spark, topic, max_files_per_trigger=1)
            await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
            import time

            time.sleep(2)
        assert any("dropped 1 late rows" in m for m in caplog.messages)
    finally:
        spark.streams.removeListener(reporter)


def test_command_line_runs_a_report(spark, scratch, test_data_dir):
    from accesslens.__main__ import main
    from accesslens.plans import over_tables

    assert all(callable(getattr(over_tables, n)) for n in over_tables.REPORTS)
    main(["report", "reject_summary", "--tables", f"{test_data_dir}/sf0.001", "--output", f"{scratch}/summary"])
    assert {r.error for r in spark.read.parquet(f"{scratch}/summary").collect()} <= {
        "malformed_json", "bad_timestamp", "bad_status", "missing_timestamp"}


def test_connection_cap_merges_partitions(spark):
    from dataclasses import replace

    from pyspark.sql import functions as F

    from accesslens.operators.envelopes import insert_envelopes
    from accesslens.sinks.http import post_envelopes
    from tests.test_sinks import SETTINGS, _Endpoint

    encoded = spark.range(0, 40, numPartitions=8).select(F.to_json(F.struct("id")).alias("json"))
    receipts = post_envelopes(insert_envelopes(encoded, "t", "logs", 3), replace(SETTINGS, max_connections=2), _Endpoint)
    assert receipts.rdd.getNumPartitions() == 2
    assert sum(r.rows for r in receipts.collect()) == 40


def test_command_line_backfill_and_group_resume(spark, scratch, test_data_dir):
    from accesslens.__main__ import main
    from accesslens.plans import over_tables

    tables = f"{test_data_dir}/sf0.001"
    main(["backfill", "--archive", f"{tables}/access_archive.parquet", "--output", f"{scratch}/counts"])
    backfilled = spark.read.parquet(f"{scratch}/counts")
    assert backfilled.exceptAll(over_tables.ip_count_from_archive(spark, tables)).count() == 0

    main(["archive", "--messages", f"{tables}/log_messages.parquet", "--output", f"{scratch}/archive",
          "--rejects", f"{scratch}/rejects", "--handover-group", "log-save-group",
          "--group-offsets", f"{tables}/group_offsets.parquet", "--consumer-groups", f"{tables}/consumer_groups.parquet"])
    archived = spark.read.parquet(f"{scratch}/archive")
    expected = over_tables.archive_from_group_offsets(spark, tables)
    assert archived.exceptAll(expected).count() == 0 and expected.exceptAll(archived).count() == 0


def test_jdbc_target_appends_each_micro_batch(spark, scratch):
    from accesslens.sinks.tables import JdbcTarget
    from accesslens.sources.messages import stream_messages
    from accesslens.streaming.jobs import await_all, start_archive_job

    appended = []

    class Recording(JdbcTarget):
        def append(self, df):
            appended.append(df.count())

    messages_df(spark, GOLDEN).write.parquet(f"{scratch}/topic")
    settings = ArchiveJobSettings(output=Recording("jdbc:none", "log_nginx_access_app"), rejects=Target.at(f"{scratch}/rejects"))
    await_all(start_archive_job(stream_messages(spark, f"{scratch}/topic"), f"{scratch}/cp", settings, available_now=True))
    assert sum(appended) == 9


def test_command_line_streams_a_folder(spark, scratch):
    from accesslens.__main__ import main

    messages_df(spark, GOLDEN).write.parquet(f"{scratch}/topic")
    main(["count", "--stream", "--available-now", "--messages", f"{scratch}/topic",
          "--output", f"{scratch}/counts", "--rejects", f"{scratch}/rejects", "--checkpoint", f"{scratch}/cp"])
    # The newest window (00:01) stays open; the two closed ones are appended.
    counts = sorted((r.remote_ip, r["count"]) for r in spark.read.parquet(f"{scratch}/counts").collect())
    assert counts == [("", 1), ("-", 1), ("203.0.113.7", 3)]
    assert spark.read.parquet(f"{scratch}/rejects").count() == 5


def test_missing_kafka_connector_is_named(spark):
    from accesslens.sources.messages import read_kafka

    with pytest.raises(RuntimeError, match="spark-sql-kafka"):
        read_kafka(spark, "broker.invalid:9092", "nginx-access-log")


def test_report_parameters_from_the_command_line(spark, scratch, test_data_dir):
    from accesslens.__main__ import main

    main(["report", "top_clients", "--tables", f"{test_data_dir}/sf0.001", "--output", f"{scratch}/top",
          "--param", "k=2"])
    ranks = {r["rank"] for r in spark.read.parquet(f"{scratch}/top").collect()}
    assert ranks == {1, 2}


def test_every_report_can_be_run_by_name():
    import inspect

    from accesslens.plans import over_tables

    helpers = {"table", "messages", "messages_to_decode", "stored_topic_stream", "access_archive"}
    reports = {
        name for name, fn in inspect.getmembers(over_tables, inspect.isfunction)
        if fn.__module__ == over_tables.__name__ and not name.startswith("_") and name not in helpers
    }
    assert reports == set(over_tables.REPORTS)
