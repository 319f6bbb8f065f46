"""What decoder, arrival keys, reply checks and deliveries must not let through. All messages are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from accesslens.__main__ import default_checkpoint
from accesslens.operators.decode import decode_messages
from accesslens.operators.receipts import reply_outcome
from accesslens.sinks.http import DeliveryError, HttpSettings, deliver, outcome_of_reply
from accesslens.sinks.tables import Target
from accesslens.sources.messages import kafka_options, kafka_records_to_messages
from tests.conftest import messages_df

MESSAGES = [
    ('{"url":"/a"}\n', None),
    ('\t{"url":"/a"} \r\n', None),
    ('{"url":"/a"} {"url":"/b"}', "malformed_json"),
    ('{"url":"/a"},{"url":"/b"}', "malformed_json"),
    ('{"url":"/a"}}', "malformed_json"),
    ('[{"url":"/a"}]', "malformed_json"),
    ("null", "malformed_json"),
    ("  ", "malformed_json"),
    ('{"@timestamp":"10:00:00Z"}', "bad_timestamp"),
    ('{"@timestamp":"T10:00"}', "bad_timestamp"),
    ("{@timestamp:5}", None),
    ("{\"@timestamp\":\"2024\",\"request_body\":\"'@timestamp': 5\"}", None),
]


@pytest.mark.parametrize("loose", [False, True])
def test_a_message_is_one_object_with_a_dated_time(spark, loose):
    rows = decode_messages(messages_df(spark, [m for m, _ in MESSAGES]), loose_keys=loose).orderBy("seq").collect()
    assert [r.error for r in rows] == [e for _, e in MESSAGES]
    assert rows[10].timestamp == dt.datetime(1970, 1, 1, 0, 0, 0, 5000)
    assert rows[11].timestamp == dt.datetime(2024, 1, 1)


def test_kafka_arrival_keys_are_unique_and_in_order(spark):
    now, later = dt.datetime(2026, 3, 2), dt.datetime(2045, 1, 1)
    places = [(now, 0, k) for k in range(4090, 8200)] + [(now, 1024, 3), (now + dt.timedelta(milliseconds=1), 0, 8200), (later, 7, 2**62)]
    records = spark.createDataFrame([(b"x", p, o, t) for t, p, o in places], "value binary, partition int, offset long, timestamp timestamp")
    rows = kafka_records_to_messages(records).orderBy("seq").collect()
    assert [(r.kafka_ts, r.kafka_partition, r.kafka_offset) for r in rows] == places
    assert len({r.seq for r in rows}) == len(places) and rows[0].seq > 0


def test_reply_log_and_sender_agree_on_bodies(spark):
    bodies = ['{"code":200}', ' {"code":200}\n', '{"code":200} junk', '{"code":200}{"code":200}', '{"code":"200"}', "{}", "", None, "[]", "200"]
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    rows = df.select("i", reply_outcome(F.lit(200), F.col("body")).alias("outcome")).orderBy("i").collect()
    assert [r.outcome for r in rows] == [outcome_of_reply(200, b) for b in bodies]


class Endpoint:
    """Stands in for a connection: notes each post in a file and gives one fixed reply."""

    def __init__(self, path, reply):
        self.path, self.reply = path, reply

    def post(self, body, headers):
        with open(self.path, "a") as out:
            out.write("x")
        return self.reply

    def close(self):
        pass


def test_delivery_stops_at_a_dead_endpoint_and_judges_itself(spark, scratch):
    envelopes = spark.range(200).selectExpr("'t' AS target_table", "1 AS rows", "'{}' AS envelope").coalesce(1)
    settings, receipts, log = HttpSettings(url="http://unused.invalid", attempts=3, backoff=0), Target.at(f"{scratch}/receipts"), f"{scratch}/posts"
    with pytest.raises(DeliveryError):
        deliver(envelopes, settings, lambda _: Endpoint(log, (None, None)), receipts)
    assert len(open(log).read()) == 3
    assert deliver(envelopes, settings, lambda _: Endpoint(log, (200, '{"code":200}')), receipts) == {"accepted": (200, 200)}


def test_default_checkpoint_is_the_same_in_every_run():
    class Session:
        def __init__(self, folder):
            self.sparkContext, self.folder = self, folder

        def getConf(self):
            return {"spark.checkpoint.dir": self.folder}

    assert default_checkpoint(Session("hdfs://shared/"), "count") == "hdfs://shared/accesslens-count-job"
    with pytest.raises(SystemExit):
        default_checkpoint(Session(None), "count")


def test_kafka_reader_takes_any_consumer_setting():
    assert kafka_options("b:9092", "t", extra={"kafka.security.protocol": "SSL"})["kafka.security.protocol"] == "SSL"
