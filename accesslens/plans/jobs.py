"""The count job and the archive job, as batch plans over a stored topic.

* The **count job** counts requests per client IP per event-time minute and
  appends the counts to ``log_ip_count_reduce``.
* The **archive job** decodes every message into a typed access-log row and
  appends it to ``log_nginx_access_app``.

Both quarantine what they cannot use in a rejects table (``seq``, reason and
the raw text), or stop at the first reject with ``on_error="fail"``. The
streaming versions live in :mod:`accesslens.streaming` and reuse the same
operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from accesslens.operators.decode import (
    archive_rejects,
    archive_rows,
    count_reject_reason,
    count_rejects,
    decode_messages,
    fail_on_reject,
)
from accesslens.operators.traffic import DEFAULT_WINDOW, client_hits, count_by_client, count_from_archive
from accesslens.schema import (
    ARCHIVE_REJECTS_TABLE,
    ARCHIVE_TABLE,
    COUNT_REJECTS_TABLE,
    COUNT_TABLE,
)
from accesslens.sinks.tables import Target

ON_ERROR_QUARANTINE = "quarantine"
ON_ERROR_FAIL = "fail"


@dataclass(frozen=True)
class CountJobSettings:
    """Parameters of the count job: one-minute windows, zero watermark delay, a 5 s trigger."""

    window: str = DEFAULT_WINDOW
    delay: str = "0 seconds"
    output: Target = field(default_factory=lambda: Target(COUNT_TABLE))
    rejects: Target = field(default_factory=lambda: Target(COUNT_REJECTS_TABLE))
    on_error: str = ON_ERROR_QUARANTINE
    trigger: str = "5 seconds"
    # Partitions of the window state, fixed when the checkpoint is created;
    # None keeps the session's spark.sql.shuffle.partitions.
    state_partitions: int | None = None
    # Accept keys that differ only in case, "_" or "-".
    loose_keys: bool = False


@dataclass(frozen=True)
class ArchiveJobSettings:
    """Parameters of the archive job."""

    output: Target = field(default_factory=lambda: Target(ARCHIVE_TABLE))
    rejects: Target = field(default_factory=lambda: Target(ARCHIVE_REJECTS_TABLE))
    on_error: str = ON_ERROR_QUARANTINE
    trigger: str = "5 seconds"
    loose_keys: bool = False


def ip_counts(messages: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Raw messages to requests per client IP per window (the count job's result)."""
    return count_by_client(client_hits(decode_messages(messages)), window)


def archive(messages: DataFrame) -> DataFrame:
    """Raw messages to typed access-log rows (the archive job's result)."""
    return archive_rows(decode_messages(messages))


def run_count_job(messages: DataFrame, settings: CountJobSettings = CountJobSettings()) -> None:
    """Run the count job once over a stored topic and append its results.

    Rejects and counts are two passes over the input: the rejects pass is a
    narrow map-only job (no shuffle) that writes the few unusable messages,
    the counts pass aggregates with one shuffle.
    """
    decoded = decode_messages(messages, keep_value=True, loose_keys=settings.loose_keys)
    if settings.on_error == ON_ERROR_FAIL:
        decoded = fail_on_reject(decoded, count_reject_reason(decoded))
    else:
        settings.rejects.append(count_rejects(decoded))
    settings.output.append(count_by_client(client_hits(decoded), settings.window))


def run_archive_job(messages: DataFrame, settings: ArchiveJobSettings = ArchiveJobSettings()) -> None:
    """Run the archive job once over a stored topic and append its rows."""
    decoded = decode_messages(messages, keep_value=True, loose_keys=settings.loose_keys)
    if settings.on_error == ON_ERROR_FAIL:
        decoded = fail_on_reject(decoded, decoded["error"])
    else:
        settings.rejects.append(archive_rejects(decoded))
    settings.output.append(archive_rows(decoded))


def run_backfill(
    archive_rows_df: DataFrame, output: Target = Target(COUNT_TABLE), window: str = DEFAULT_WINDOW
) -> None:
    """Backfill per-client window counts from the typed archive into ``output``."""
    output.append(count_from_archive(archive_rows_df, window))
