"""Schemas, column names and wire names shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a topic read as a table: the arrival key, the broker position and
# the message text.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("kafka_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# JSON keys of one access-log message, in the order the web servers write them,
# paired with the column each one becomes.
WIRE_KEYS = [
    ("@timestamp", "timestamp"),
    ("url", "url"),
    ("status", "status"),
    ("domain", "domain"),
    ("remote_addr", "remote_addr"),
    ("request_body", "request_body"),
    ("request_uri", "request_uri"),
    ("xff", "xff"),
    ("remoteIp", "remote_ip"),
]

# The typed access-log record.
ACCESS_COLUMNS = [column for _, column in WIRE_KEYS]

ACCESS_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("domain", T.StringType()),
        T.StructField("remote_addr", T.StringType()),
        T.StructField("request_body", T.StringType()),
        T.StructField("request_uri", T.StringType()),
        T.StructField("xff", T.StringType()),
        T.StructField("remote_ip", T.StringType()),
    ]
)

# One finished window of the count job.
IP_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("remote_ip", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("start", T.TimestampType()),
        T.StructField("end", T.TimestampType()),
    ]
)

# Reasons a message is quarantined instead of processed.
MALFORMED_JSON = "malformed_json"
BAD_TIMESTAMP = "bad_timestamp"
BAD_STATUS = "bad_status"
MISSING_TIMESTAMP = "missing_timestamp"

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Default names of the tables the two jobs append to.
COUNT_TABLE = "log_ip_count_reduce"
ARCHIVE_TABLE = "log_nginx_access_app"
COUNT_REJECTS_TABLE = "log_ip_count_rejects"
ARCHIVE_REJECTS_TABLE = "log_nginx_access_rejects"
