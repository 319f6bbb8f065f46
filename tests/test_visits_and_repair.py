"""Visits, response times and repairs on small rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from accesslens.operators.repair import backlog, corrected_counts, with_delivery
from accesslens.operators.visits import client_visits, response_millis
from accesslens.plans import over_tables

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def test_a_pause_of_exactly_the_gap_continues_a_visit(spark):
    rows = [
        (1, T0, "a,proxy", "/in", None), (3, T0 + dt.timedelta(minutes=30), "a", "/x", None), (2, T0 + dt.timedelta(minutes=30), "a", "/x", None),
        (4, T0 + dt.timedelta(minutes=60), "a", None, None), (5, T0 + dt.timedelta(minutes=90, milliseconds=1), "a", "/new", None),
        (6, T0, "b", "/b", None), (7, None, "b", "/b", None), (8, T0, ",", "/b", None), (9, T0, "b", "/b", "bad_status"),
    ]
    decoded = spark.createDataFrame(rows, "seq long, timestamp timestamp, xff string, url string, error string")
    got = {(r.remote_ip, r.requests, r.pages, r.entry_url, r.exit_url) for r in client_visits(decoded).collect()}
    assert got == {("a", 4, 2, "/in", None), ("a", 1, 1, "/new", "/new"), ("b", 1, 1, "/b", "/b")}
    assert client_visits(decoded, "2 hours").count() == 2


def test_response_times_are_cut_to_whole_milliseconds(spark):
    want = {"0.123": 123, "0.29": 290, "2": 2000, "1.9999": 1999, "1.0E-4": None, "-": None, "": None, "0.1, 0.2": None, ".5": None, None: None}
    df = spark.createDataFrame([(x,) for x in want], "s string")
    assert {r.s: r.ms for r in df.select("s", response_millis(F.col("s")).alias("ms")).collect()} == want


def test_one_accepted_request_delivers_a_row(spark):
    rows = spark.createDataFrame([(k,) for k in range(1, 5)], "seq long")
    carried = spark.createDataFrame([(10, 1), (11, 1), (11, 2), (12, 3), (13, 4), (11, 99)], "request_id long, seq long")
    receipts = spark.createDataFrame([(10, "t", True), (11, "t", False), (12, "T", True)], "request_id long, target_table string, accepted boolean")
    found = with_delivery(rows, ["seq"], carried, receipts, "t")
    assert {r.seq: r.delivery for r in found.collect()} == {1: "delivered", 2: "to_resend", 3: "unsent", 4: "unsent"}
    assert tuple(backlog(found, "t").first()) == ("t", 4, 1, 1, 2)
    assert tuple(backlog(found.filter("false"), "t").first()) == ("t", 0, 0, 0, 0)


def test_rows_to_resend_are_written_per_table(spark, test_data_dir, scratch):
    counts = over_tables.delivery_backlog(spark, f"{test_data_dir}/sf0.001", resend=scratch).collect()
    assert {r.target_table: r.to_resend for r in counts} == {
        r.target_table: spark.read.parquet(f"{scratch}/{r.target_table}").count() for r in counts
    }


def test_corrected_live_counts_equal_the_complete_ones(spark, test_data_dir):
    tables = f"{test_data_dir}/sf0.001"
    live = over_tables.ip_count_per_row_watermark(spark, tables)
    corrections = over_tables.count_corrections(spark, tables).cache()
    once = corrected_counts(live, corrections)
    twice = corrected_counts(once, corrections)
    assert once.exceptAll(over_tables.ip_count_job(spark, tables)).count() == 0
    assert once.exceptAll(twice).count() == twice.exceptAll(once).count() == 0
    assert corrections.agg(F.sum(F.col("count") - F.col("live_count"))).first()[0] == over_tables.late_rows(spark, tables).count()
