"""Per-client window counts: arrival order, client-IP rules and invariants."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from accesslens.functions.client_ip import client_ip, usable_xff
from accesslens.operators.traffic import access_entity, count_from_archive, with_client_ip
from accesslens.plans.jobs import ip_counts
from tests.conftest import messages_df
from tests.test_decode import GOLDEN

# X-Forwarded-For headers and the client each names (None: no client).
XFF_CASES = [
    ("203.0.113.7", "203.0.113.7"),
    ("203.0.113.7, 172.16.0.1", "203.0.113.7"),
    ("203.0.113.7,", "203.0.113.7"),
    (" 203.0.113.7 ,172.16.0.1", " 203.0.113.7 "),
    ("2001:db8::1, 172.16.0.1", "2001:db8::1"),
    ("unknown, 203.0.113.7", "unknown"),
    ("-", "-"),
    ("", ""),
    (",203.0.113.7", ""),
    (", ", ""),
    (",", None),
    (",,,", None),
    (None, None),
]


def test_client_ip_rules(spark):
    df = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(XFF_CASES)], "i int, xff string")
    got = {r.i: (r.ip, r.ok) for r in df.select("i", client_ip(F.col("xff")).alias("ip"), usable_xff(F.col("xff")).alias("ok")).collect()}
    for i, (_, expected) in enumerate(XFF_CASES):
        assert got[i] == (expected, expected is not None)


def test_golden_counts_follow_arrival_order(spark):
    rows = ip_counts(messages_df(spark, GOLDEN)).collect()
    got = sorted((r.remote_ip, r["count"], r.start.isoformat(), r.end.isoformat()) for r in rows)
    assert got == [
        ("", 1, "2024-01-01T00:00:59.999000", "2024-01-01T00:00:59.999000"),
        ("-", 1, "2024-01-01T00:00:20", "2024-01-01T00:00:20"),
        ("203.0.113.7", 1, "2024-01-01T00:01:00", "2024-01-01T00:01:00"),
        # Arrivals at :30, :50, :10: the window ends before it starts.
        ("203.0.113.7", 3, "2024-01-01T00:00:30", "2024-01-01T00:00:10"),
    ]


BASE_MS = 1704067200000


def _message(ms, xff):
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
    xff_part = "" if xff is None else ',"xff":' + ('"%s"' % xff)
    return '{"@timestamp":"%s"%s}' % (stamp.strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z", xff_part)


events = st.lists(
    st.tuples(st.integers(0, 5 * 60_000), st.sampled_from(["a", "b, c", "", ",", ",x", None, " a "])),
    min_size=1,
    max_size=40,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(events)
def test_counts_match_brute_force(spark, evs):
    values = [_message(ms, x) for ms, x in evs]
    expected = {}
    for seq, (ms, xff) in enumerate(evs, start=1):
        if xff is None or (xff != "" and set(xff) == {","}):
            continue
        at = BASE_MS + ms
        key = (xff.split(",")[0], at // 60_000)
        n, first, last = expected.get(key, (0, None, None))
        expected[key] = (n + 1, first if first is not None else at, at)
    df = ip_counts(messages_df(spark, values).repartition(3))
    got = {
        (r.remote_ip, r.start_ms // 60_000): (r["count"], r.start_ms, r.end_ms)
        for r in df.select("remote_ip", "count", F.unix_millis("start").alias("start_ms"), F.unix_millis("end").alias("end_ms")).collect()
    }
    assert got == expected


def test_archive_backfill_and_projections(spark):
    rows = [
        (dt.datetime(2024, 1, 1, 0, 0, 30), "a, p"),
        (dt.datetime(2024, 1, 1, 0, 0, 10), "a"),
        (dt.datetime(2024, 1, 1, 0, 0, 10), "a"),
        (None, "a"),
        (dt.datetime(2024, 1, 1, 0, 1, 0), ","),
        (dt.datetime(2024, 1, 1, 0, 1, 0), None),
    ]
    archive = spark.createDataFrame(
        [(t, "/", 200, "d", "r", "-", "/", x, None) for t, x in rows],
        "timestamp timestamp, url string, status int, domain string, remote_addr string, "
        "request_body string, request_uri string, xff string, remote_ip string",
    )
    counts = [(r.remote_ip, r["count"], r.start, r.end) for r in count_from_archive(archive).collect()]
    assert counts == [("a", 3, dt.datetime(2024, 1, 1, 0, 0, 10), dt.datetime(2024, 1, 1, 0, 0, 30))]
    entity = access_entity(archive)
    assert "xff" not in entity.columns and entity.count() == 6
    assert entity.filter("count = 0 AND start = 0 AND `end` = 0").count() == 6
    assert [r.client_ip for r in with_client_ip(archive).collect()] == ["a", "a", "a", "a", None, None]


def test_top_clients_is_exact(spark):
    import random

    from accesslens.operators.traffic import top_clients

    rng = random.Random(3)
    rows = []
    for hour in range(3):
        for client in range(40):
            for minute in rng.sample(range(60), rng.randint(1, 5)):
                rows.append((f"10.0.0.{client}", dt.datetime(2024, 1, 1, hour, minute), rng.choice([1, 2, 2, 5])))
    counts = spark.createDataFrame(rows, "remote_ip string, start timestamp, count bigint").withColumn("end", F.col("start"))
    got = [
        (r.hour.hour, r["rank"], r.remote_ip, r.requests)
        for r in top_clients(counts, k=3).orderBy("hour", "rank").collect()
    ]
    expected = []
    for hour in range(3):
        totals = {}
        for ip, start, n in rows:
            if start.hour == hour:
                totals[ip] = totals.get(ip, 0) + n
        best = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
        expected += [(hour, i + 1, ip, n) for i, (ip, n) in enumerate(best)]
    assert got == expected


def _first_hop(xff):
    """Model of the header rule: split on commas, drop trailing empty tokens, take the first."""
    if xff is None:
        return None
    if xff == "":
        return ""
    tokens = xff.split(",")
    while tokens and tokens[-1] == "":
        tokens.pop()
    return tokens[0] if tokens else None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=", a\t-:é", max_size=6)), min_size=1, max_size=60))
def test_client_ip_matches_the_split_rule(spark, headers):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(headers)], "i int, xff string")
    got = {r.i: r.ip for r in df.select("i", client_ip(F.col("xff")).alias("ip")).collect()}
    assert got == {i: _first_hop(x) for i, x in enumerate(headers)}


def test_top_clients_hours_are_utc_in_any_session_zone(spark):
    from accesslens.operators.traffic import top_clients

    counts = spark.createDataFrame(
        [("a", dt.datetime(2024, 1, 1, 10, 20), 3), ("b", dt.datetime(2024, 1, 1, 10, 40), 2)],
        "remote_ip string, start timestamp, count bigint",
    ).withColumn("end", F.col("start"))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        hours = {r.h for r in top_clients(counts).select(F.unix_seconds("hour").alias("h")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert hours == {int(dt.datetime(2024, 1, 1, 10, tzinfo=dt.timezone.utc).timestamp())}


def test_window_length_is_a_parameter(spark, test_data_dir):
    from accesslens.plans import over_tables

    tables = f"{test_data_dir}/sf0.001"
    minute = over_tables.ip_count_job(spark, tables)
    hour = over_tables.ip_count_job(spark, tables, window="1 hour")
    total = minute.agg(F.sum("count")).first()[0]
    assert hour.agg(F.sum("count")).first()[0] == total
    assert hour.count() < minute.count()
    assert all(r.start.hour == r.end.hour for r in hour.collect())
