"""Append results to a table, created from the DataFrame's schema when missing.

A target is either a catalog table (by name) or a Parquet folder (by path).
Both are created on first write. Batch appends are atomic per job; the
streaming variants use Spark's file or table sink, which commits each
micro-batch exactly once against the query's checkpoint.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter


@dataclass(frozen=True)
class Target:
    """A table to append to: a catalog ``name``, or a Parquet ``path``."""

    name: str
    path: str | None = None

    @classmethod
    def at(cls, path: str, name: str | None = None) -> Target:
        """A Parquet folder; ``name`` only labels it."""
        return cls(name or path.rstrip("/").rsplit("/", 1)[-1], path)

    def append(self, df: DataFrame) -> None:
        """Append a batch DataFrame, creating the table if needed."""
        writer = df.write.mode("append")
        if self.path:
            writer.parquet(self.path)
        else:
            writer.saveAsTable(self.name)

    def read(self, spark) -> DataFrame:
        """The table's current content."""
        return spark.read.parquet(self.path) if self.path else spark.table(self.name)

    def start_stream(self, writer: DataStreamWriter):
        """Start a streaming append into the table; returns the query."""
        if self.path:
            return writer.format("parquet").option("path", self.path).start()
        return writer.toTable(self.name)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Append to a JDBC table, created from the DataFrame's schema when missing.

    Delivery is at-least-once: a retried task may insert its rows again.
    """
    df.write.mode("append").jdbc(url, table, properties=properties or {})


@dataclass(frozen=True)
class JdbcTarget:
    """A job output in a JDBC database table, created from the schema when missing.

    Batch appends are one JDBC write; as a streaming output each micro-batch is
    appended with ``foreachBatch``. Delivery is at-least-once: a replayed
    micro-batch or retried task inserts its rows again, so give the table a
    key the database can deduplicate on if that matters.
    """

    url: str
    table: str
    properties: dict = field(default_factory=dict)

    @property
    def name(self) -> str:
        return self.table

    def append(self, df: DataFrame) -> None:
        append_jdbc(df, self.url, self.table, self.properties)

    def read(self, spark) -> DataFrame:
        return spark.read.jdbc(self.url, self.table, properties=self.properties)

    def start_stream(self, writer: DataStreamWriter):
        return writer.foreachBatch(lambda batch, batch_id: self.append(batch)).start()
