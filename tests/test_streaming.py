"""Streaming count and archive jobs: closing windows, late rows, restarts, the watermark guard."""

import os

from pyspark.sql import functions as F

from accesslens.plans.jobs import ArchiveJobSettings, CountJobSettings
from accesslens.sinks.tables import Target
from accesslens.sources.messages import stream_messages
from accesslens.streaming.jobs import await_all, dropped_late_rows, start_archive_job, start_count_job
from tests.conftest import messages_df
from tests.test_counts import _message


def _write_file(spark, topic, first_seq, evs):
    values = [_message(s * 1000, x) for s, x in evs]
    df = messages_df(spark, values).withColumn("seq", F.col("seq") + first_seq)
    df.coalesce(1).write.mode("append").parquet(topic)
    return first_seq + len(evs)


def _count_settings(root):
    return CountJobSettings(output=Target.at(f"{root}/counts"), rejects=Target.at(f"{root}/rejects"))


def _emitted(spark, settings):
    if not os.path.exists(settings.output.path):
        return []
    rows = settings.output.read(spark).select(
        "remote_ip", "count", (F.unix_millis("start") / 1000 - 1704067200).cast("int").alias("s"),
        (F.unix_millis("end") / 1000 - 1704067200).cast("int").alias("e"),
    )
    return sorted(tuple(r) for r in rows.collect())


FILES = [[(30, "a"), (50, "a"), (10, "a"), (20, "b")], [(60, "a")], [(40, "a")], [(45, "a")], [(180, "c")]]


def test_late_drop_and_restart(spark, scratch):
    topic, settings, seq = f"{scratch}/topic", _count_settings(scratch), 0
    dropped = 0
    for evs in FILES:
        seq = _write_file(spark, topic, seq, evs)
        queries = start_count_job(stream_messages(spark, topic), f"{scratch}/cp", settings, available_now=True)
        await_all(queries)
        dropped += dropped_late_rows(queries[0])
    assert _emitted(spark, settings) == [("a", 1, 60, 60), ("a", 3, 30, 10), ("b", 1, 20, 20)]
    assert dropped == 2


def test_one_batch_lag(spark, scratch):
    topic, settings, seq = f"{scratch}/topic", _count_settings(scratch), 0
    for evs in FILES:
        seq = _write_file(spark, topic, seq, evs)
    source = stream_messages(spark, topic, max_files_per_trigger=1)
    await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
    assert _emitted(spark, settings) == [("a", 1, 60, 60), ("a", 4, 30, 40), ("b", 1, 20, 20)]


def test_rows_without_client_move_the_clock(spark, scratch):
    topic, settings = f"{scratch}/topic", _count_settings(scratch)
    seq = _write_file(spark, topic, 0, [(10, "a")])
    _write_file(spark, topic, seq, [(70, None)])
    source = stream_messages(spark, topic, max_files_per_trigger=1)
    await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
    assert _emitted(spark, settings) == [("a", 1, 10, 10)]


def test_window_closes_only_at_its_end(spark, scratch):
    topic, settings = f"{scratch}/topic", _count_settings(scratch)
    seq = _write_file(spark, topic, 0, [(10, "a")])
    spark.createDataFrame(
        [(seq + 1, 0, 0, None, '{"@timestamp":"2024-01-01T00:00:59.999Z","xff":"a"}')],
        "seq bigint, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string",
    ).write.mode("append").parquet(topic)
    source = stream_messages(spark, topic, max_files_per_trigger=1)
    await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
    assert _emitted(spark, settings) == []


def test_archive_restart_writes_each_row_once(spark, scratch):
    topic = f"{scratch}/topic"
    settings = ArchiveJobSettings(output=Target.at(f"{scratch}/archive"), rejects=Target.at(f"{scratch}/rejects"))
    seq = _write_file(spark, topic, 0, [(30, "a"), (10, None)])
    # Made-up messages below; one is broken on purpose.
    await_all(start_archive_job(stream_messages(spark, topic), f"{scratch}/cp", settings, available_now=True))
    _write_file(spark, topic, seq, [(5, "b")])
    spark.createDataFrame(
        [(99, 0, 0, None, "{broken")],
        "seq bigint, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string",
    ).write.mode("append").parquet(topic)
    await_all(start_archive_job(stream_messages(spark, topic), f"{scratch}/cp", settings, available_now=True))
    assert sorted(r.seq for r in settings.output.read(spark).collect()) == [1, 2, 3]
    assert [(r.seq, r.error) for r in settings.rejects.read(spark).collect()] == [(99, "malformed_json")]


def test_streaming_job_can_stop_at_a_reject(spark, scratch):
    import pytest
    from dataclasses import replace

    topic = f"{scratch}/topic"
    seq = _write_file(spark, topic, 0, [(10, "a")])
    # Made-up broken message.
    spark.createDataFrame(
        [(seq + 1, 0, 0, None, "{broken")],
        "seq bigint, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string",
    ).write.mode("append").parquet(topic)
    settings = replace(_count_settings(scratch), on_error="fail")
    queries = start_count_job(stream_messages(spark, topic), f"{scratch}/cp", settings, available_now=True)
    assert len(queries) == 1
    with pytest.raises(Exception, match="rejected message"):
        await_all(queries)


def test_a_failing_query_stops_its_sibling(spark, scratch):
    import pytest

    topic = f"{scratch}/topic"
    _write_file(spark, topic, 0, [(10, "a")])
    queries = start_count_job(stream_messages(spark, topic), f"{scratch}/cp", _count_settings(scratch))
    # A stand-in sibling that fails on its first batch.
    spark.createDataFrame([(1,)], "x int").write.parquet(f"{scratch}/other")
    failing = (
        spark.readStream.schema("x int").parquet(f"{scratch}/other")
        .selectExpr("raise_error('stand-in failure') AS y")
        .writeStream.format("noop").option("checkpointLocation", f"{scratch}/cp-other").start()
    )
    with pytest.raises(Exception, match="stand-in failure"):
        await_all([*queries, failing])
    assert not any(q.isActive for q in queries)


def test_smaller_batches_only_lose_rows(spark, tmp_path_factory):
    import random

    from accesslens.plans.jobs import ip_counts

    rng = random.Random(17)
    for example in range(3):
        scratch = str(tmp_path_factory.mktemp(f"law{example}"))
        evs = [(rng.randint(0, 400), rng.choice(["a", "b", "c, d", ""])) for _ in range(60)]
        cuts = sorted(rng.sample(range(1, len(evs)), rng.randint(1, 5)))
        topic, settings, seq = f"{scratch}/topic", _count_settings(scratch), 0
        for lo, hi in zip([0, *cuts], [*cuts, len(evs)]):
            seq = _write_file(spark, topic, seq, evs[lo:hi])
        source = stream_messages(spark, topic, max_files_per_trigger=1)
        await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
        streamed = {(ip, s // 60): n for ip, n, s, _ in _emitted(spark, settings)}
        batch_df = ip_counts(spark.read.parquet(topic)).select(
            "remote_ip", "count", (F.unix_millis("start") / 1000 - 1704067200).cast("int").alias("s")
        )
        batch = {(r.remote_ip, r.s // 60): r["count"] for r in batch_df.collect()}
        assert set(streamed) <= set(batch)
        assert all(n <= batch[key] for key, n in streamed.items())


def test_state_partitions_apply_to_the_new_checkpoint_only(spark, scratch):
    from dataclasses import replace

    topic = f"{scratch}/topic"
    seq = _write_file(spark, topic, 0, [(10, "a")])
    _write_file(spark, topic, seq, [(70, "b")])
    before = spark.conf.get("spark.sql.shuffle.partitions")
    settings = replace(_count_settings(scratch), state_partitions=3)
    source = stream_messages(spark, topic, max_files_per_trigger=1)
    await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert _emitted(spark, settings) == [("a", 1, 10, 10)]
    state = os.listdir(f"{scratch}/cp/counts/state/0")
    assert sorted(d for d in state if d.isdigit()) == ["0", "1", "2"]


def test_streaming_archive_into_catalog_tables(spark, scratch):
    topic = f"{scratch}/topic"
    _write_file(spark, topic, 0, [(30, "a"), (10, None), (5, ",")])
    settings = ArchiveJobSettings(output=Target("stream_archive_rows"), rejects=Target("stream_archive_rejects"))
    await_all(start_archive_job(stream_messages(spark, topic), f"{scratch}/cp", settings, available_now=True))
    assert sorted(r.seq for r in spark.table("stream_archive_rows").collect()) == [1, 2, 3]
    assert spark.table("stream_archive_rejects").count() == 0


def test_topic_reads_the_same_as_batch_and_as_stream(spark, scratch, test_data_dir):
    from accesslens.plans import over_tables

    tables = f"{test_data_dir}/sf0.001"
    query = (
        over_tables.stored_topic_stream(spark, tables)
        .writeStream.format("parquet").option("path", f"{scratch}/copy")
        .option("checkpointLocation", f"{scratch}/cp").trigger(availableNow=True).start()
    )
    await_all([query])
    streamed = spark.read.parquet(f"{scratch}/copy")
    batch = over_tables.log_source(spark, tables)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
