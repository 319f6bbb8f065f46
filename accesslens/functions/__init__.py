"""Column expressions: the per-row building blocks of every job.

All of them are built from Spark's own SQL functions, so they run inside
whole-stage code generation on the executors and work unchanged on batch and
streaming DataFrames.
"""

from accesslens.functions.client_ip import client_ip, usable_xff
from accesslens.functions.decode import (
    event_time,
    lenient_json_text,
    normalized_key,
    parse_message,
    parse_message_loose,
    status_code,
)
from accesslens.functions.wire import access_row_json, ip_count_json

__all__ = [
    "access_row_json",
    "client_ip",
    "event_time",
    "ip_count_json",
    "lenient_json_text",
    "normalized_key",
    "parse_message",
    "parse_message_loose",
    "status_code",
    "usable_xff",
]
