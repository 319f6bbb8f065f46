"""Rows in the insert endpoint's wire format, and insert requests (envelopes).

An envelope is one request body: the target table, the ``auto`` create mode,
the database (twice, as ``database`` and ``connect``) and ``data``, an array of
encoded rows. Credentials are not part of an envelope; the HTTP sink adds
them at send time, so they never become a column or reach storage.

Envelopes are cut from each partition's rows in order, on the executors, with
no shuffle: a partition of N rows becomes ceil(N / chunk) requests.
"""

from __future__ import annotations

import json
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.wire import access_row_json, ip_count_json
from accesslens.schema import ACCESS_COLUMNS

# The functions below run in Python workers, which need not have this package
# installed: their code travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREATE_MODE = "auto"

ENVELOPE_SCHEMA = "target_table string, rows int, envelope string"


def encode_ip_counts(counts: DataFrame) -> DataFrame:
    """Count rows as ``remote_ip``, ``start`` and their wire JSON."""
    return counts.select(
        "remote_ip",
        "start",
        ip_count_json(F.col("remote_ip"), F.col("count"), F.col("start"), F.col("end")).alias("json"),
    )


def encode_access_rows(rows: DataFrame) -> DataFrame:
    """Archive rows as ``seq`` and their wire JSON under the message keys."""
    return rows.select("seq", access_row_json(*[F.col(c) for c in ACCESS_COLUMNS]).alias("json"))


def envelope_header(table: str, database: str) -> str:
    """The fixed start of every envelope for ``table``, up to the data array."""
    head = json.dumps(
        {"table": table, "table_create_type": CREATE_MODE, "database": database, "connect": database},
        ensure_ascii=False,
        separators=(",", ":"),
    )
    return head[:-1] + ',"data":['


def _chunker(table: str, database: str, chunk: int):
    header = envelope_header(table, database)
    schema = pa.schema([("target_table", pa.string()), ("rows", pa.int32()), ("envelope", pa.string())])

    def build(rows: pa.Array) -> pa.RecordBatch:
        n = len(rows)
        starts = list(range(0, n, chunk)) + [n]
        offsets = pa.array(starts, pa.int32())
        sizes = pc.subtract(offsets[1:], offsets[:-1])
        lists = pa.ListArray.from_arrays(offsets, rows)
        data = pc.binary_join(lists, ",")
        body = pc.binary_join_element_wise(pa.scalar(header), data, pa.scalar("]}"), "")
        return pa.RecordBatch.from_arrays(
            [pa.array([table] * len(body), pa.string()), sizes.cast(pa.int32()), body], schema=schema
        )

    def cut(batches):
        pending = pa.array([], pa.string())
        for batch in batches:
            rows = pa.concat_arrays([pending, batch.column("json").cast(pa.string())])
            full = (len(rows) // chunk) * chunk
            if full:
                yield build(rows.slice(0, full))
            pending = rows.slice(full)
        if len(pending):
            yield build(pending)

    return cut


def insert_envelopes(encoded: DataFrame, table: str, database: str, chunk: int = 1) -> DataFrame:
    """Wrap encoded rows (a ``json`` column) into envelopes of at most ``chunk`` rows.

    Every encoded row lands in exactly one envelope; which rows share one
    is decided by partition order.
    """
    if chunk < 1:
        raise ValueError("chunk must be at least 1")
    return encoded.select(F.col("json").cast("string")).filter(F.col("json").isNotNull()).mapInArrow(
        _chunker(table, database, chunk), ENVELOPE_SCHEMA
    )
