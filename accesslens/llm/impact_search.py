"""Exact top-k inner-product search over an impact-ordered index.

Vectors are indexed in blocks. A block holds its postings, the non-zero
components, in segments of equal quantised impact: the magnitude's power of
two. A block of queries takes the segments from the largest impact down and
adds up scores. What the segments still to come can add to a pair is at most
the product of the query's length and the length of the vector's remaining
part, so a vector leaves a query's race only when that bound proves that it
can't reach the query's k-th best score. The few that stay are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import staged

BLOCK = 2048
BLOCKS_A_SLICE = 8
#: Below this share of open pairs, exact scores cost less than the next segments.
FEW = 0.02


def packed(vectors: DataFrame, size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors: ``ids``, and ``parts`` as rows of ``width`` components."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), size):
                some = batch.slice(first, size)
                lengths = some["parts"].value_lengths().to_numpy()
                width = max(1, int(lengths.max()))
                parts = np.zeros((len(some), width), np.int64)
                parts[np.arange(width) < lengths[:, None]] = some["parts"].flatten().to_numpy()
                columns = [some["id"].to_numpy().tobytes(), parts.astype(np.min_scalar_type(-np.abs(parts).max() - 1)).tobytes()]
                columns = [pa.array([x], pa.binary()) for x in columns]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([width], pa.int32())], ["ids", "parts", "width"])

    return vectors.mapInArrow(pack, "ids binary, parts binary, width int")


def unpacked(ids: bytes, parts: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, np.int64)
    return ids, np.frombuffer(parts, f"i{len(parts) // (len(ids) * width)}").reshape(len(ids), width).astype(np.int64)


def impact_segments(parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Postings by descending quantised impact, each with the length of what is left of every vector."""
    level = np.frexp(np.abs(parts).astype(np.float64))[1]
    for k in np.unique(level[parts != 0])[::-1]:
        rest = np.where(level < k, parts, 0).astype(np.float64)
        yield np.where(level == k, parts, 0).astype(np.float64), np.sqrt((rest**2).sum(axis=1))


class Race:
    """The best ``k`` vectors so far of each query in a block."""

    def __init__(self, ids: np.ndarray, parts: np.ndarray, k: int):
        self.ids, self.parts, self.k = ids, parts, k
        self.lengths = np.sqrt((parts.astype(np.float64) ** 2).sum(axis=1))
        self.least = np.full(len(ids), -np.inf)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in ids]

    def meet(self, ids: np.ndarray, parts: np.ndarray) -> None:
        width = max(parts.shape[1], self.parts.shape[1])
        parts, own = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (parts, self.parts))
        weights = own.astype(np.float64)
        # Rounding stays far below this: whole numbers under 2**53 add up exactly.
        slack = 1 + 1e-9 * self.lengths.max() * np.sqrt((parts.astype(np.float64) ** 2).sum(axis=1)).max()
        scores = np.zeros((len(own), len(ids)))
        possible = self.ids[:, None] != ids
        others = possible.copy()
        for segment, rest in impact_segments(parts):
            scores += weights @ segment.T
            reach = self.lengths[:, None] * rest + slack
            if len(ids) > self.k:
                sure = np.partition(np.where(others, scores - reach, -np.inf), -self.k, axis=1)[:, -self.k]
                np.maximum(self.least, sure, out=self.least)
            possible &= scores + reach >= self.least[:, None]
            if possible.mean() < FEW:
                break
        query, vector = np.nonzero(possible)
        exact = np.einsum("ij,ij->i", own[query], parts[vector])
        bounds = np.searchsorted(query, np.arange(len(own) + 1))
        for q in np.flatnonzero(np.diff(bounds)):
            here = slice(bounds[q], bounds[q + 1])
            score = np.concatenate((self.best[q][0], exact[here]))
            vec = np.concatenate((self.best[q][1], ids[vector[here]]))
            order = np.lexsort((vec, -score))[: self.k]
            self.best[q] = score[order], vec[order]
            if len(order) == self.k:
                self.least[q] = max(self.least[q], score[order[-1]])

    def results(self) -> pa.RecordBatch:
        counts = [len(score) for score, _ in self.best]
        columns = [np.repeat(self.ids, counts), *(np.concatenate([x[n] for x in self.best]) for n in (1, 0))]
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both inputs have ``id`` and ``parts``, an array of whole numbers. Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; ties go to the
    smaller id, and a query never meets its own id. A shorter array counts as
    filled up with zeros. Rows that repeat an id and its array count once; rows
    whose id is null take no part. Queries with no other vector have no rows.
    """
    vectors, queries = (x.filter("id IS NOT NULL").dropDuplicates(["id", "parts"]) for x in (vectors, queries))
    index = staged(packed(vectors, BLOCK).withColumn("block", F.monotonically_increasing_id()), "impact-index")
    order = Window.orderBy("block")  # one row for each block of 2,048 vectors, without its postings
    slices = index.select("block", ((F.row_number().over(order) - 1) / BLOCKS_A_SLICE).cast("long").alias("slice"))
    asked = staged(packed(queries, BLOCK // 2).withColumn("asked", F.monotonically_increasing_id()), "impact-queries")
    # Every block of queries visits every slice of the index.
    visits = asked.select(F.col("asked"), F.lit(0).alias("all")).join(slices.withColumn("all", F.lit(0)), "all").select("asked", "block", "slice")
    asked = asked.select("asked", *[F.col(c).alias(f"own_{c}") for c in ("ids", "parts", "width")])
    visits = visits.join(index, "block").join(asked, "asked")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        race, now = None, None
        for batch in batches:
            for row in batch.to_pylist():
                if (row["asked"], row["slice"]) != now:
                    if race:
                        yield race.results()
                    race, now = Race(*unpacked(row["own_ids"], row["own_parts"], row["own_width"]), k), (row["asked"], row["slice"])
                race.meet(*unpacked(row["ids"], row["parts"], row["width"]))
        if race:
            yield race.results()

    visits = visits.repartition("asked", "slice").sortWithinPartitions("asked", "slice", "block")
    found = visits.mapInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.dropDuplicates().withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")


def whole_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64) -> DataFrame:
    """Components times ``scale``, rounded down. Vectors that are null, or hold null or no finite number, are left out."""
    parts = F.transform(F.col(vector_column), lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    odd = F.exists(F.col(vector_column), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.col(vector_column).isNotNull() & ~F.coalesce(odd, F.lit(True))
    return df.filter(good).select(F.col(id_column).cast("long").alias("id"), parts.alias("parts"))
