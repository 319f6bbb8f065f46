"""Consumer-group positions, backlog, and insert receipts on small made-up tables."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from accesslens.operators.receipts import insert_receipts, outcome_summary
from accesslens.sources.offsets import group_lag, newest_commits, unread_messages

T0 = dt.datetime(2026, 3, 2)


def _messages(spark):
    rows = [(p * 100 + o, p, o, T0, f"m{p}-{o}") for p in range(3) for o in range(10, 15)]
    return spark.createDataFrame(rows, "seq bigint, kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")


def _commits(spark):
    rows = [
        (1, "g", "t", 0, 11, T0),
        (2, "g", "t", 0, 13, T0 + dt.timedelta(seconds=5)),
        (3, "g", "t", 0, 12, T0 + dt.timedelta(seconds=5)),  # same time: greater offset wins
        (0, "g", "t", 0, 10, T0 + dt.timedelta(seconds=1)),  # id order means nothing
        (5, "g", "t", 1, 20, T0),
        (6, "h", "t", 2, 14, T0),
    ]
    return spark.createDataFrame(rows, "commit_id bigint, group_id string, topic string, kafka_partition int, committed_offset bigint, committed_at timestamp")


def _groups(spark, reset):
    return spark.createDataFrame([("g", "count", "t", reset, T0)], "group_id string, job string, topic string, auto_offset_reset string, created_at timestamp")


def test_newest_commit_breaks_ties_by_offset(spark):
    got = {(r.group_id, r.kafka_partition): r.committed_offset for r in newest_commits(_commits(spark)).collect()}
    assert got == {("g", 0): 13, ("g", 1): 20, ("h", 2): 14}


def test_unread_messages_follow_positions_and_reset_policy(spark):
    for reset, partition2 in [("earliest", [10, 11, 12, 13, 14]), ("latest", []), (None, [])]:
        rows = unread_messages(_messages(spark), _commits(spark), _groups(spark, reset), "g").collect()
        got = sorted((r.kafka_partition, r.kafka_offset) for r in rows)
        assert got == [(0, 13), (0, 14)] + [(2, o) for o in partition2]
    unknown = unread_messages(_messages(spark), _commits(spark), _groups(spark, "earliest"), "nobody")
    assert unknown.count() == 0


def test_group_lag(spark):
    got = {(r.group_id, r.kafka_partition): r.lag for r in group_lag(_commits(spark), _messages(spark)).collect()}
    assert got == {("g", 0): 2, ("g", 1): 0, ("h", 2): 1}


def test_receipts(spark):
    sent = T0
    # Made-up reply log, with broken and refused replies on purpose.
    rows = [
        (1, "log_ip_count_reduce", sent, 1, 200, '{"code":200}'),
        (1, "log_ip_count_reduce", sent, 1, 200, '{"code":200}'),  # logged twice
        (2, "log_ip_count_reduce", sent, 1, 200, '{"code":"200"}'),
        (3, "log_nginx_access_app", sent, 2, 200, '{ "code" : 200 , "extra": [1] }'),
        (4, "log_nginx_access_app", sent, 1, 200, "<html>error</html>"),
        (5, "log_nginx_access_app", sent, 1, 200, ""),
        (6, "log_nginx_access_app", sent, 1, 201, '{"code":200}'),
        (7, "Log_Nginx_Access_App", sent, 1, None, None),
        (8, "log_ip_count_reduce", sent, 1, 200, '{"msg":"x"}'),
        (9, "log_ip_count_reduce", sent, 1, 200, "[200]"),
    ]
    replies = spark.createDataFrame(rows, "request_id bigint, target_table string, sent_at timestamp, rows_in_request int, http_status int, body string")
    receipts = insert_receipts(replies)
    got = {r.request_id: (r.accepted, r.outcome) for r in receipts.collect()}
    assert got == {
        1: (True, "accepted"), 2: (False, "refused"), 3: (True, "accepted"), 4: (False, "unreadable"),
        5: (False, "unreadable"), 6: (False, "http_error"), 7: (False, "no_reply"), 8: (False, "refused"),
        9: (False, "unreadable"),
    }
    summary = {(r.target_table, r.outcome): (r.requests, r.rows) for r in outcome_summary(receipts).collect()}
    assert summary[("log_nginx_access_app", "accepted")] == (1, 2)
    assert summary[("Log_Nginx_Access_App", "no_reply")] == (1, 1)
    assert sum(v[0] for v in summary.values()) == 9


def test_handover_offsets_for_kafka(spark):
    from accesslens.sources.messages import kafka_options
    from accesslens.sources.offsets import handover_offsets

    offsets = handover_offsets(_commits(spark), _groups(spark, "earliest"), "g", "t", partitions=[0, 1, 2])
    assert offsets == {0: 13, 1: 20, 2: -2}
    latest = handover_offsets(_commits(spark), _groups(spark, None), "g", "t", partitions=[0, 1, 2])
    assert latest[2] == -1
    options = kafka_options("b:9092", "t", offsets)
    assert options["startingOffsets"] == '{"t": {"0": 13, "1": 20, "2": -2}}'

_commit_lists = st.lists(
    st.tuples(st.sampled_from(["g", "h"]), st.integers(0, 2), st.integers(8, 16), st.integers(0, 3)),
    min_size=1,
    max_size=12,
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(_commit_lists, st.sampled_from(["earliest", "latest", None]))
def test_positions_and_backlog_match_a_model(spark, commits, reset):
    rows = [(i, g, "t", p, o, T0 + dt.timedelta(seconds=s)) for i, (g, p, o, s) in enumerate(commits)]
    offsets_df = spark.createDataFrame(rows, "commit_id bigint, group_id string, topic string, kafka_partition int, committed_offset bigint, committed_at timestamp")
    newest = {}
    for _, g, _, p, o, at in rows:
        key = (g, p)
        if key not in newest or (at, o) > newest[key]:
            newest[key] = (at, o)
    lag = {(r.group_id, r.kafka_partition): r.lag for r in group_lag(offsets_df, _messages(spark)).collect()}
    assert lag == {key: sum(1 for o in range(10, 15) if o >= off) for key, (_, off) in newest.items()}
    unread = unread_messages(_messages(spark), offsets_df, _groups(spark, reset), "g").collect()
    expected = []
    for p in range(3):
        if ("g", p) in newest:
            expected += [(p, o) for o in range(10, 15) if o >= newest[("g", p)][1]]
        elif reset == "earliest":
            expected += [(p, o) for o in range(10, 15)]
    assert sorted((r.kafka_partition, r.kafka_offset) for r in unread) == sorted(expected)


# Made-up reply bodies, many of them broken on purpose.
_bodies = st.one_of(
    st.none(),
    st.sampled_from(["", "   ", "<html>error</html>", "[200]", "null", "200", '{"code":200', "{}"]),
    st.builds(
        lambda code, extra, pad: pad + json.dumps({"code": code, **extra}) + pad,
        st.one_of(st.just(200), st.integers(100, 599), st.just("200"), st.just(200.0), st.booleans(), st.none()),
        st.dictionaries(st.sampled_from(["msg", "rows"]), st.integers(0, 9), max_size=2),
        st.sampled_from(["", " ", "\n"]),
    ),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([200, 201, 500, None]), _bodies), min_size=1, max_size=30))
def test_reply_log_and_sender_agree(spark, replies):
    from pyspark.sql import functions as F

    from accesslens.operators.receipts import reply_outcome
    from accesslens.sinks.http import outcome_of_reply

    df = spark.createDataFrame([(i, s, b) for i, (s, b) in enumerate(replies)], "i int, status int, body string")
    got = {r.i: r.o for r in df.select("i", reply_outcome(F.col("status"), F.col("body")).alias("o")).collect()}
    assert got == {i: outcome_of_reply(s, b) for i, (s, b) in enumerate(replies)}
