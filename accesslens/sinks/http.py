"""Deliver envelopes to the HTTP insert endpoint from the executors.

Each partition of envelopes opens one connection (kept alive across its
requests), posts every envelope with a bearer token, and yields one receipt
per envelope. A reply is accepted only with status 200 and a JSON object
whose ``code`` is the integer 200; anything else is retried a bounded
number of times with back-off, then recorded as failed. The caller (a batch
job, or ``foreachBatch`` of a streaming job) fails when any receipt is not
accepted.

Delivery is at-least-once: the endpoint offers no transaction or key, so a
replayed micro-batch or a retried task may send rows again.

Account and password are spliced into each request body at send time; the
bearer token is sent as a header. None of them is stored or becomes a
column.
"""

from __future__ import annotations

import json
import sys
import time
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.operators.receipts import ACCEPTED, HTTP_ERROR, NO_REPLY, REFUSED, UNREADABLE
from accesslens.session import new_run_dir
from accesslens.sinks.tables import Target

# The functions below run in Python workers, which need not have this package
# installed: their code travels with each task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECEIPT_SCHEMA = "target_table string, rows int, http_status int, attempts int, elapsed_ms int, outcome string"


@dataclass(frozen=True)
class HttpSettings:
    """Endpoint, run-time credentials and the timing of one delivery."""

    url: str
    token: str | None = None
    account: str | None = None
    password: str | None = None
    connect_timeout: float = 15.0
    read_timeout: float = 60.0
    attempts: int = 3
    backoff: float = 0.5
    max_connections: int | None = None

    def __repr__(self) -> str:
        return f"HttpSettings(url={self.url!r}, attempts={self.attempts})"


class HttpConnection:
    """One kept-alive connection to the endpoint (standard library only)."""

    def __init__(self, settings: HttpSettings):
        import http.client

        parts = urlsplit(settings.url)
        cls = http.client.HTTPSConnection if parts.scheme == "https" else http.client.HTTPConnection
        self._path = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        self._conn = cls(parts.hostname, parts.port, timeout=settings.connect_timeout)
        self._settings = settings
        self._errors = http.client.HTTPException

    def post(self, body: bytes, headers: dict) -> tuple[int | None, str | None]:
        try:
            if self._conn.sock is None:
                self._conn.connect()
                self._conn.sock.settimeout(self._settings.read_timeout)
            self._conn.request("POST", self._path, body=body, headers=headers)
            reply = self._conn.getresponse()
            text = reply.read().decode("utf-8", "replace")
            return reply.status, text if reply.status == 200 else None
        except (OSError, self._errors):
            self._conn.close()
            return None, None

    def close(self) -> None:
        self._conn.close()


def outcome_of_reply(status: int | None, body: str | None) -> str:
    """Outcome of one reply; the same rule as the reply-log receipts."""
    if status is None:
        return NO_REPLY
    if status != 200:
        return HTTP_ERROR
    try:
        doc = json.loads(body) if body else None
    except ValueError:
        return UNREADABLE
    if not isinstance(doc, dict):
        return UNREADABLE
    code = doc.get("code")
    return ACCEPTED if type(code) is int and code == 200 else REFUSED


def with_credentials(envelope: str, account: str | None, password: str | None) -> str:
    """The envelope with ``account`` and ``password`` added as its first keys."""
    creds = json.dumps({"account": account, "password": password}, ensure_ascii=False, separators=(",", ":"))
    return creds[:-1] + "," + envelope.lstrip()[1:]


def _sender(settings: HttpSettings, connect):
    headers = {"Content-Type": "application/json; charset=utf-8"}
    if settings.token:
        headers["Authorization"] = f"Bearer {settings.token}"
    schema = pa.schema(
        [
            ("target_table", pa.string()),
            ("rows", pa.int32()),
            ("http_status", pa.int32()),
            ("attempts", pa.int32()),
            ("elapsed_ms", pa.int32()),
            ("outcome", pa.string()),
        ]
    )

    def send(batches):
        conn = connect(settings)
        stopped = False
        try:
            for batch in batches:
                if stopped:
                    continue
                cols = batch.to_pydict()
                out = {name: [] for name in schema.names}
                for table, rows, envelope in zip(cols["target_table"], cols["rows"], cols["envelope"]):
                    body = with_credentials(envelope, settings.account, settings.password).encode("utf-8")
                    began = time.monotonic()
                    for attempt in range(1, settings.attempts + 1):
                        status, text = conn.post(body, headers)
                        outcome = outcome_of_reply(status, text)
                        if outcome == ACCEPTED or attempt == settings.attempts:
                            break
                        time.sleep(settings.backoff * 2 ** (attempt - 1))
                    out["target_table"].append(table)
                    out["rows"].append(rows)
                    out["http_status"].append(status)
                    out["attempts"].append(attempt)
                    out["elapsed_ms"].append(int((time.monotonic() - began) * 1000))
                    out["outcome"].append(outcome)
                    # The delivery fails anyway: leave the rest for its next attempt.
                    stopped = outcome != ACCEPTED
                    if stopped:
                        break
                yield pa.RecordBatch.from_pydict(out, schema=schema)
        finally:
            conn.close()

    return send


def post_envelopes(envelopes: DataFrame, settings: HttpSettings, connect=HttpConnection) -> DataFrame:
    """Receipts of posting the envelopes: one row per request.

    A task stops posting after the first request that isn't accepted within
    its attempts, so a dead endpoint isn't asked again for every other one.

    ``connect(settings)`` returns an object with ``post(body, headers)`` and
    ``close()``; the default opens a real HTTP connection. With
    ``settings.max_connections``, partitions are merged (without a shuffle)
    so that at most that many connections post at once. The returned
    DataFrame sends when it is evaluated, so evaluate it once.
    """
    if settings.max_connections:
        envelopes = envelopes.coalesce(settings.max_connections)
    return envelopes.mapInArrow(_sender(settings, connect), RECEIPT_SCHEMA)


class DeliveryError(RuntimeError):
    """Some insert requests were not accepted."""


def deliver(envelopes: DataFrame, settings: HttpSettings, connect=HttpConnection, receipts=None) -> dict:
    """Post all envelopes once and fail if any request was not accepted.

    Returns ``{outcome: (requests, rows)}``. With ``receipts`` (a
    :class:`~accesslens.sinks.tables.Target`), this delivery's receipts are
    stored in a folder of their own, appended there and summarized; otherwise
    the requests are sent in a single job whose only result is the summary.
    """
    posted = post_envelopes(envelopes, settings, connect)
    if receipts is not None:
        own = Target.at(new_run_dir(envelopes.sparkSession, "receipts"))
        own.append(posted)
        posted = own.read(envelopes.sparkSession)
        receipts.append(posted)
    summary = (
        posted.groupBy("outcome")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("rows").alias("rows"))
        .collect()
    )
    result = {row["outcome"]: (row["requests"], row["rows"] or 0) for row in summary}
    failed = {k: v for k, v in result.items() if k != ACCEPTED}
    if failed:
        raise DeliveryError(f"insert requests not accepted: {failed}")
    return result


@dataclass(frozen=True)
class HttpTarget:
    """A job output that delivers rows to the HTTP insert endpoint.

    ``encode`` turns the job's rows into a DataFrame with a ``json`` column
    (``encode_ip_counts`` for counts, ``encode_access_rows`` for the archive).
    As a streaming output it delivers each micro-batch with ``foreachBatch``
    and fails the batch (and so the query) when any request is refused; a
    restarted query replays that batch, so delivery is at-least-once.
    """

    settings: HttpSettings
    table: str
    database: str
    encode: object
    chunk: int = 1
    connect: object = HttpConnection

    @property
    def name(self) -> str:
        return self.table

    def append(self, df: DataFrame) -> dict:
        from accesslens.operators.envelopes import insert_envelopes

        envelopes = insert_envelopes(self.encode(df), self.table, self.database, self.chunk)
        return deliver(envelopes, self.settings, self.connect)

    def start_stream(self, writer):
        return writer.foreachBatch(lambda batch, batch_id: self.append(batch)).start()
