"""Wire encoding, envelopes and the HTTP sink with stand-in connections."""

import json
import sys

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from accesslens.operators.envelopes import encode_access_rows, encode_ip_counts, insert_envelopes
from accesslens.sinks.http import DeliveryError, HttpSettings, deliver, outcome_of_reply, post_envelopes, with_credentials
from accesslens.sinks.tables import Target


# The stand-in endpoints below run in Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_encoded_rows_round_trip(spark):
    counts = spark.createDataFrame(
        [(" a\t\"é😀", 3, 1704067230000, 1704067210000), (None, 1, 1704067200000, 1704067200000)],
        "remote_ip string, count bigint, s bigint, e bigint",
    ).select("remote_ip", "count", F.timestamp_millis("s").alias("start"), F.timestamp_millis("e").alias("end"))
    docs = [json.loads(r.json) for r in encode_ip_counts(counts).collect()]
    assert {"remoteIp": " a\t\"é😀", "count": 3, "start": 1704067230000, "end": 1704067210000} in docs
    assert {"count": 1, "start": 1704067200000, "end": 1704067200000} in docs


def test_access_rows_use_message_keys(spark):
    rows = spark.createDataFrame(
        [(7, 1704067250000, None, 404, None, None, "{\"k\":1}", None, "203.0.113.7", None)],
        "seq bigint, ms bigint, url string, status int, domain string, remote_addr string, "
        "request_body string, request_uri string, xff string, remote_ip string",
    ).withColumn("timestamp", F.timestamp_millis("ms"))
    (row,) = encode_access_rows(rows).collect()
    assert json.loads(row.json) == {"@timestamp": 1704067250000, "status": 404, "request_body": '{"k":1}', "xff": "203.0.113.7"}


@pytest.mark.parametrize("chunk", [1, 3, 7, 100])
def test_envelopes_carry_every_row_once(spark, chunk):
    encoded = spark.range(0, 50, numPartitions=4).select(F.to_json(F.struct(F.col("id").alias("n"))).alias("json"))
    envs = insert_envelopes(encoded, "log_ip_count_reduce", "logs", chunk).collect()
    seen = []
    for e in envs:
        doc = json.loads(e.envelope)
        assert set(doc) == {"table", "table_create_type", "database", "connect", "data"}
        assert (doc["table"], doc["table_create_type"], doc["database"], doc["connect"]) == (
            "log_ip_count_reduce", "auto", "logs", "logs")
        assert 1 <= e.rows == len(doc["data"]) <= chunk
        seen += [d["n"] for d in doc["data"]]
    assert sorted(seen) == list(range(50))


def test_reply_outcomes():
    # Made-up replies.
    assert outcome_of_reply(200, '{"code":200}') == "accepted"
    assert outcome_of_reply(200, ' {"code": 200, "x": 1} ') == "accepted"
    assert outcome_of_reply(200, '{"code":"200"}') == "refused"
    assert outcome_of_reply(200, "{}") == "refused"
    assert outcome_of_reply(200, "<html>") == "unreadable"
    assert outcome_of_reply(200, "") == "unreadable"
    assert outcome_of_reply(201, '{"code":200}') == "http_error"
    assert outcome_of_reply(None, None) == "no_reply"


def test_credentials_are_spliced_at_send_time():
    # Made-up credentials.
    out = json.loads(with_credentials('{"table":"t","data":[]}', "test-user", "test-password"))
    assert out == {"account": "test-user", "password": "test-password", "table": "t", "data": []}


class _Endpoint:
    """Stand-in connection: replies from a fixed script per attempt."""

    replies = [(200, '{"code":200}')]

    def __init__(self, settings):
        self.calls = 0

    def post(self, body, headers):
        assert headers["Authorization"] == "Bearer test-token"
        doc = json.loads(body)
        assert doc["account"] == "test-user" and doc["password"] == "test-password"
        reply = self.replies[min(self.calls, len(self.replies) - 1)]
        self.calls += 1
        return reply

    def close(self):
        pass


class _FlakyEndpoint(_Endpoint):
    replies = [(None, None), (503, None), (200, '{"code":200}')]


class _RefusingEndpoint(_Endpoint):
    replies = [(200, '{"code":"200"}')]


def _envelopes(spark):
    encoded = spark.range(0, 10, numPartitions=2).select(F.to_json(F.struct("id")).alias("json"))
    return insert_envelopes(encoded, "log_ip_count_reduce", "logs", 4)


# Made-up credentials for stand-in endpoints.
SETTINGS = HttpSettings(url="http://insert.invalid/", token="test-token", account="test-user",
                        password="test-password", backoff=0.0)


def test_delivery_accepts(spark, scratch):
    summary = deliver(_envelopes(spark), SETTINGS, _Endpoint, receipts=Target.at(f"{scratch}/receipts"))
    assert summary == {"accepted": (4, 10)}
    receipts = Target.at(f"{scratch}/receipts").read(spark)
    assert "account" not in receipts.columns and "password" not in receipts.columns


def test_delivery_retries_then_accepts(spark):
    rows = post_envelopes(_envelopes(spark), SETTINGS, _FlakyEndpoint).collect()
    assert {r.outcome for r in rows} == {"accepted"}
    assert max(r.attempts for r in rows) == 3


def test_refused_inserts_fail_the_batch(spark):
    with pytest.raises(DeliveryError):
        deliver(_envelopes(spark), SETTINGS, _RefusingEndpoint)


def test_settings_hide_secrets():
    assert "test-token" not in repr(SETTINGS) and "test-password" not in repr(SETTINGS)


class _CollectingEndpoint(_Endpoint):
    """Stand-in that records received rows in a file named by the URL path."""

    def __init__(self, settings):
        super().__init__(settings)
        from urllib.parse import urlsplit
        import os
        import uuid

        folder = urlsplit(settings.url).path
        os.makedirs(folder, exist_ok=True)
        self._out = open(os.path.join(folder, uuid.uuid4().hex), "w")

    def post(self, body, headers):
        reply = super().post(body, headers)
        for row in json.loads(body)["data"]:
            self._out.write(json.dumps(row) + "\n")
        return reply

    def close(self):
        self._out.close()


def test_streaming_count_job_delivers_over_http(spark, scratch):
    from dataclasses import replace

    from accesslens.plans.jobs import CountJobSettings
    from accesslens.sinks.http import HttpTarget
    from accesslens.sources.messages import stream_messages
    from accesslens.streaming.jobs import await_all, start_count_job
    from tests.test_streaming import FILES, _write_file

    topic, seq = f"{scratch}/topic", 0
    for evs in FILES:
        seq = _write_file(spark, topic, seq, evs)
    target = HttpTarget(replace(SETTINGS, url=f"file://{scratch}/received"), "log_ip_count_reduce", "logs",
                        encode_ip_counts, chunk=2, connect=_CollectingEndpoint)
    settings = CountJobSettings(output=target, rejects=Target.at(f"{scratch}/rejects"))
    source = stream_messages(spark, topic, max_files_per_trigger=1)
    await_all(start_count_job(source, f"{scratch}/cp", settings, available_now=True))
    received = spark.read.json(f"{scratch}/received")
    got = sorted((r.remoteIp, r["count"], r.start % 60000 // 1000, r.end % 60000 // 1000) for r in received.collect())
    assert got == [("a", 1, 0, 0), ("a", 4, 30, 40), ("b", 1, 20, 20)]


def test_envelope_for_one_count_row(spark):
    from accesslens.plans.jobs import ip_counts
    from tests.conftest import messages_df
    from tests.test_decode import GOLDEN

    counts = ip_counts(messages_df(spark, GOLDEN)).filter("remote_ip = '203.0.113.7' AND count = 3")
    (row,) = insert_envelopes(encode_ip_counts(counts), "log_ip_count_reduce", "logs", 1).collect()
    # Made-up credentials.
    sent = json.loads(with_credentials(row.envelope, "test-user", "test-password"))
    assert sent == {
        "table": "log_ip_count_reduce", "table_create_type": "auto",
        "account": "test-user", "password": "test-password", "database": "logs", "connect": "logs",
        "data": [{"count": 3, "end": 1704067210000, "remoteIp": "203.0.113.7", "start": 1704067230000}],
    }


def test_http_connection_reports_unreachable_endpoint_as_no_reply():
    from accesslens.sinks.http import HttpConnection

    # Port 9 on the loopback address: nothing listens there, the connect is refused.
    conn = HttpConnection(HttpSettings(url="http://127.0.0.1:9/insert", connect_timeout=1, read_timeout=1))
    try:
        assert conn.post(b"{}", {}) == (None, None)
    finally:
        conn.close()


def test_refused_streaming_delivery_stops_the_job(spark, scratch):
    from dataclasses import replace

    from accesslens.plans.jobs import CountJobSettings
    from accesslens.sinks.http import HttpTarget
    from accesslens.sources.messages import stream_messages
    from accesslens.streaming.jobs import await_all, start_count_job
    from tests.test_streaming import FILES, _write_file

    topic, seq = f"{scratch}/topic", 0
    for evs in FILES[:2]:
        seq = _write_file(spark, topic, seq, evs)
    target = HttpTarget(replace(SETTINGS, attempts=2), "log_ip_count_reduce", "logs", encode_ip_counts,
                        connect=_RefusingEndpoint)
    settings = CountJobSettings(output=target, rejects=Target.at(f"{scratch}/rejects"))
    queries = start_count_job(stream_messages(spark, topic), f"{scratch}/cp", settings, available_now=True)
    with pytest.raises(Exception, match="not accepted"):
        await_all(queries)
    assert not any(q.isActive for q in queries)
