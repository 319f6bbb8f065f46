"""Every query over stored tables against its reference SQL, run in DuckDB."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from accesslens.plans import over_tables
from accesslens.plans import over_tables_sql as sql

TABLES = [
    "log_messages", "access_archive", "archive_keyed", "insert_replies", "archive_request_rows", "count_request_rows",
    "group_offsets", "consumer_groups",
]

PAIRS = {
    "log_source": sql.LOG_SOURCE,
    "drop_empty": sql.DROP_EMPTY,
    "decode_access_log": sql.DECODE_ACCESS_LOG,
    "client_ip": sql.CLIENT_IP,
    "archive_job": sql.ARCHIVE_JOB,
    "archive_rejects": sql.ARCHIVE_REJECTS,
    "archive_stream": sql.ARCHIVE_STREAM,
    "archive_from_group_offsets": sql.ARCHIVE_FROM_GROUP_OFFSETS,
    "ip_count_job": sql.IP_COUNT_JOB,
    "ip_count_rejects": sql.IP_COUNT_REJECTS,
    "reject_summary": sql.REJECT_SUMMARY,
    "ip_count_stream": sql.IP_COUNT_STREAM,
    "ip_count_from_group_offsets": sql.IP_COUNT_FROM_GROUP_OFFSETS,
    "ip_count_from_archive": sql.IP_COUNT_FROM_ARCHIVE,
    "event_time_watermark": sql.EVENT_TIME_WATERMARK,
    "late_rows": sql.LATE_ROWS,
    "ip_count_per_row_watermark": sql.IP_COUNT_PER_ROW_WATERMARK,
    "access_entity": sql.ACCESS_ENTITY,
    "archive_client_ip": sql.ARCHIVE_CLIENT_IP,
    "resume_from_group_offsets": sql.RESUME_FROM_GROUP_OFFSETS,
    "group_lag": sql.GROUP_LAG,
    "insert_receipts": sql.INSERT_RECEIPTS,
    "insert_outcome_summary": sql.INSERT_OUTCOME_SUMMARY,
    "top_clients": sql.TOP_CLIENTS,
    "hot_clients": sql.HOT_CLIENTS,
    "status_mix": sql.STATUS_MIX,
    "late_rows_by_delay": sql.LATE_ROWS_BY_DELAY,
    "client_activity": sql.CLIENT_ACTIVITY,
    "encode_ip_counts": sql.ENCODE_IP_COUNTS,
    "encode_access_rows": sql.ENCODE_ACCESS_ROWS,
    "insert_envelopes": sql.INSERT_ENVELOPES,
    "delivery_backlog": sql.DELIVERY_BACKLOG,
    "archive_dedup": sql.ARCHIVE_DEDUP,
    "count_corrections": sql.COUNT_CORRECTIONS,
    "client_visits": sql.CLIENT_VISITS,
    "site_audience": sql.SITE_AUDIENCE,
    "upstream_latency": sql.UPSTREAM_LATENCY,
    "backlog_over_time": sql.BACKLOG_OVER_TIME,
    "site_outages": sql.SITE_OUTAGES,
}


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def _folders(root):
    return [f for f in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, f))]


@pytest.fixture(scope="module")
def duck(test_data_dir):
    cons = {}
    for folder in _folders(test_data_dir):
        con = duckdb.connect()
        con.execute("SET TimeZone='UTC'")
        for t in TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{test_data_dir}/{folder}/{t}.parquet'")
        cons[folder] = con
    return cons


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql(spark, duck, test_data_dir, name):
    for folder, con in duck.items():
        df = getattr(over_tables, name)(spark, f"{test_data_dir}/{folder}")
        pdf = df.toPandas().astype(object)
        got = Counter(tuple(_norm(v) for v in row) for row in pdf.where(pdf.notna(), None).itertuples(index=False))
        want = Counter(tuple(_norm(v) for v in row) for row in con.execute(PAIRS[name]).fetchall())
        assert got == want, (folder, list((got - want).elements())[:3], list((want - got).elements())[:3])
