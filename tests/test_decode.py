"""The lenient decoder on hand-written messages, including broken ones."""

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.operators.decode import count_rejects, decode_messages, drop_empty, archive_rejects
from tests.conftest import messages_df

# Made-up access-log messages; line 5 is empty, 13-14 are broken on purpose.
GOLDEN = [
    '{"@timestamp":"2024-01-01T08:00:30+08:00","url":"/login","status":200,"domain":"www.example.com",'
    '"remote_addr":"192.0.2.1","request_body":"-","request_uri":"/login?a=1","xff":"203.0.113.7, 172.16.0.1"}',
    '{"@timestamp":"2024-01-01T00:00:50Z","status":"404","xff":"203.0.113.7","agent":"ignored"}',
    '{"@timestamp":1704067210000,"status":"","xff":"203.0.113.7"}',
    '{"@timestamp":"2024-01-01 00:00:20","request_body":"{\\x22k\\x22:1}","xff":"-"}',
    "",
    '{"@timestamp":"2024-01-01T00:00:55Z","remote_addr":"192.0.2.1","remoteIp":"198.51.100.9"}',
    '{"@timestamp":"2024-01-01T00:00:56Z","xff":","}',
    '{"@timestamp":"2024-01-01T00:00:59.999Z","request_body":{"k": 1},"xff":""}',
    '{"@timestamp":"2024-01-01T00:01:00Z","xff":"203.0.113.7"}',
    '{"url":"/no-time","xff":"203.0.113.7"}',
    '{"@timestamp":"2024-01-01T00:01:05Z","status":"abc","xff":"203.0.113.7"}',
    '{"@timestamp":"yesterday","xff":"203.0.113.7"}',
    "{not json",
    "null",
]


def ts(text):
    return dt.datetime.fromisoformat(text)


def decoded_by_seq(spark, values):
    rows = decode_messages(messages_df(spark, values)).collect()
    return {r.seq: r for r in rows}


def test_golden_lines(spark):
    rows = decoded_by_seq(spark, GOLDEN)
    assert 5 not in rows
    assert rows[1].timestamp == ts("2024-01-01 00:00:30")
    assert rows[1].status == 200 and rows[1].url == "/login" and rows[1].xff == "203.0.113.7, 172.16.0.1"
    assert rows[2].status == 404 and rows[2].timestamp == ts("2024-01-01 00:00:50")
    assert rows[3].status is None and rows[3].timestamp == ts("2024-01-01 00:00:10")
    assert rows[4].request_body == '{"k":1}' and rows[4].timestamp == ts("2024-01-01 00:00:20")
    assert rows[6].remote_ip == "198.51.100.9" and rows[6].xff is None
    assert rows[8].request_body == '{"k":1}' and rows[8].timestamp == ts("2024-01-01 00:00:59.999")
    assert rows[10].timestamp is None and rows[10].error is None
    errors = {seq: r.error for seq, r in rows.items() if r.error}
    assert errors == {11: "bad_status", 12: "bad_timestamp", 13: "malformed_json", 14: "malformed_json"}
    assert all(rows[s].url is None and rows[s].timestamp is None for s in errors)


def test_more_broken_shapes(spark):
    # Made-up messages, most of them broken on purpose.
    values = [
        "   ",
        '["not", "an", "object"]',
        "42",
        '{"a":1,}',
        '{"@timestamp":"2026-13-45T99:00:00Z","xff":"a"}',
        '{"a":1} trailing',
        '{"@timestamp":"-","xff":"a"}',
        '{"@timestamp":"","status":"2OO"}',
        '{"@timestamp":"2024-01-01T00:00:20Z",url:"/bare-key","xff":"a"}',
        '{"url":"tab\there","request_body":"caf\\xc3\\xa9 \\\\x22 kept"}',
    ]
    rows = decoded_by_seq(spark, values)
    assert [rows[i].error for i in range(1, 5)] == ["malformed_json"] * 4
    assert rows[5].error == "bad_timestamp"
    assert rows[6].error == "malformed_json"
    assert rows[7].error == "bad_timestamp"
    assert rows[8].error == "bad_status"
    assert rows[9].error is None and rows[9].url == "/bare-key"
    assert rows[10].url == "tab\there"
    # \xHH becomes U+00HH; an escaped backslash before x22 stays text.
    assert rows[10].request_body == "cafÃ© \\x22 kept"


def test_event_time_ignores_session_zone(spark):
    values = [
        '{"@timestamp":"2024-01-01 00:00:20","xff":"a"}',
        '{"@timestamp":"2024-01-01T08:00:30+08:00","xff":"a"}',
        '{"@timestamp":"1704067210000","xff":"a"}',
        '{"@timestamp":"2024-01-01T00:00:59.999123Z","xff":"a"}',
    ]
    df = decode_messages(messages_df(spark, values)).select("seq", F.unix_millis("timestamp").alias("ms"))
    expected = {1: 1704067220000, 2: 1704067230000, 3: 1704067210000, 4: 1704067259999}
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Asia/Shanghai"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert {r.seq: r.ms for r in df.collect()} == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_numbers_in_any_json_form_are_epoch_millis(spark):
    values = [
        '{"@timestamp":1.7e12,"xff":"a"}',
        '{"@timestamp":1704067210000.9,"xff":"a"}',
        '{"@timestamp":-1e400,"xff":"a"}',
        '{"@timestamp":"12345678901234567890","xff":"a"}',
    ]
    rows = decoded_by_seq(spark, values)
    assert rows[1].timestamp == dt.datetime(2023, 11, 14, 22, 13, 20)
    assert rows[2].timestamp == ts("2024-01-01 00:00:10")
    assert rows[3].error == "bad_timestamp" and rows[4].error == "bad_timestamp"


def test_drop_empty_keeps_blank_and_broken(spark):
    # Made-up messages, broken on purpose.
    df = messages_df(spark, [None, "", "   ", "null", "{broken"])
    assert sorted(r.seq for r in drop_empty(df).collect()) == [3, 4, 5]


def test_rejects_keep_raw_text(spark):
    decoded = decode_messages(messages_df(spark, GOLDEN), keep_value=True)
    count = {r.seq: (r.error, r.value) for r in count_rejects(decoded).collect()}
    archive = {r.seq: r.error for r in archive_rejects(decoded).collect()}
    assert count[10] == ("missing_timestamp", GOLDEN[9])
    assert count[13] == ("malformed_json", "{not json")
    assert set(count) == {10, 11, 12, 13, 14}
    assert set(archive) == {11, 12, 13, 14}


def test_parser_runs_once_and_stays_on_the_jvm(spark, capsys):
    from accesslens.plans.jobs import ip_counts

    ip_counts(messages_df(spark, GOLDEN)).explain(mode="formatted")
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert "EvalPython" not in plan and "PythonUDF" not in plan

_text = st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\\"), max_size=10)
_value = st.one_of(st.none(), _text, st.integers(-1000, 1000), st.dictionaries(st.sampled_from("ab"), st.integers(0, 9), max_size=2))
_record = st.fixed_dictionaries(
    {},
    optional={
        "@timestamp": st.integers(1_500_000_000_000, 1_900_000_000_000),
        "url": _value, "status": st.integers(100, 599), "domain": _value, "remote_addr": _value,
        "request_body": _value, "request_uri": _value, "xff": _value, "remoteIp": _value, "agent": _value,
    },
)


def _expected_text(v):
    if v is None:
        return None
    if isinstance(v, dict):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(_record, st.booleans()), min_size=1, max_size=25))
def test_decoder_matches_a_json_model(spark, records):
    values = []
    for record, nginx_escapes in records:
        text = json.dumps(record, ensure_ascii=False)
        if nginx_escapes:
            text = text.replace('\\"', "\\x22")
        values.append(text)
    rows = decoded_by_seq(spark, values)
    for seq, (record, _) in enumerate(records, start=1):
        row = rows[seq]
        assert row.error is None
        assert row.status == record.get("status")
        if "@timestamp" in record:
            epoch = dt.datetime(1970, 1, 1)
            assert row.timestamp == epoch + dt.timedelta(milliseconds=record["@timestamp"])
        for key, column in [("url", "url"), ("domain", "domain"), ("remote_addr", "remote_addr"),
                            ("request_body", "request_body"), ("request_uri", "request_uri"),
                            ("xff", "xff"), ("remoteIp", "remote_ip")]:
            assert row[column] == _expected_text(record.get(key)), (key, record)


def test_loose_keys_are_opt_in(spark):
    # Made-up message whose keys differ from the usual ones in case and separators.
    values = ['{"@timestamp":"2024-01-01T00:00:20Z","URL":"/x","Remote-Addr":"r","XFF":"a, b","remote_ip":"c","Status":"404"}']
    exact = decode_messages(messages_df(spark, values)).first()
    assert (exact.url, exact.remote_addr, exact.xff, exact.remote_ip, exact.status) == (None, None, None, None, None)
    loose = decode_messages(messages_df(spark, values), loose_keys=True).first()
    assert (loose.url, loose.remote_addr, loose.xff, loose.remote_ip, loose.status) == ("/x", "r", "a, b", "c", 404)
    broken = decode_messages(messages_df(spark, GOLDEN), loose_keys=True).filter("error IS NOT NULL")
    assert {r.seq: r.error for r in broken.collect()} == {
        11: "bad_status", 12: "bad_timestamp", 13: "malformed_json", 14: "malformed_json"}


def test_type_of_the_event_time_comes_from_its_own_field(spark):
    # Made-up messages whose bodies imitate the key.
    rows = decode_messages(
        messages_df(
            spark,
            [
                """{"@timestamp":"2024","request_body":"{'@timestamp': 5}"}""",
                """{"@timestamp":2024,"request_body":"{'@timestamp': 'x'}"}""",
                """{"@timestamp":"2024","upstream_response_time":"500E-3"}""",
                """{"@timestamp":1.5e3,"upstream_response_time":0.0005}""",
            ],
        ),
        extra=("upstream_response_time",),
    ).orderBy("seq")
    found = rows.select(F.unix_millis("timestamp"), "upstream_response_time").collect()
    year = 1704067200000
    assert [r[0] for r in found] == [year, 2024, year, 1500]
    assert [found[2][1], float(found[3][1]), "E" in found[3][1]] == ["500E-3", 0.0005, False]
    late = decode_messages(messages_df(spark, ["""{"@Timestamp":2024}""", """{"@Timestamp":"2024"}"""]), loose_keys=True)
    assert [r[0] for r in late.orderBy("seq").select(F.unix_millis("timestamp")).collect()] == [2024, year]
