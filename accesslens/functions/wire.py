"""Rows rendered as the insert endpoint's wire JSON.

Instants travel as epoch milliseconds, keys carry the names the endpoint's
tables use, and null fields are left out. ``to_json`` runs on the JVM and
omits null fields, so no Python serializer is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.schema import WIRE_KEYS

# Write every null field out of the object rather than as JSON null.
JSON_WRITE_OPTIONS = {"ignoreNullFields": "true"}


def ip_count_json(remote_ip: Column, count: Column, start: Column, end: Column) -> Column:
    """One count row as ``{"remoteIp", "count", "start", "end"}``."""
    return F.to_json(
        F.struct(
            remote_ip.alias("remoteIp"),
            count.alias("count"),
            F.unix_millis(start).alias("start"),
            F.unix_millis(end).alias("end"),
        ),
        JSON_WRITE_OPTIONS,
    )


def access_row_json(*columns: Column) -> Column:
    """One access record under the keys the web servers write.

    Takes the nine access-log columns in the order of ``ACCESS_COLUMNS``;
    ``@timestamp`` becomes epoch milliseconds.
    """
    fields = []
    for (key, name), column in zip(WIRE_KEYS, columns, strict=True):
        if name == "timestamp":
            column = F.unix_millis(column)
        fields.append(column.alias(key))
    return F.to_json(F.struct(*fields), JSON_WRITE_OPTIONS)
