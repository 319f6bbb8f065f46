"""Hard negatives: vectors of another label that score almost as high as an anchor's best matches.

Every vector is stored with its length and its angles to a few reference
directions. By the triangle inequality, the angle between an anchor and a vector is
at least the difference of their angles to a reference, and at most their sum. With
both lengths this bounds the inner product. Anchors meet the vectors in blocks that
lie in one direction, and exact scores are worked out only where the bounds overlap
a score that is still wanted. Rounding is on the safe side throughout.

Anchors are taken a few thousand at a time, so what is sent to the tasks never
grows with the data, and vectors are read where they are stored, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import staged
from accesslens.session import new_run_dir

#: Reference directions, and the vectors that they are learned from.
REFERENCES, SAMPLE = 16, 2_000
#: Anchors of one pass over the vectors, and of one comparison.
ANCHORS, TILE = 8_192, 128
#: Slack for angles, far above their rounding error.
SLACK = 1e-6


class Block(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    lengths: np.ndarray
    angles: np.ndarray

    def part(self, at: slice | np.ndarray) -> Block:
        return Block(*(x[at] for x in self))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Arrays of numbers as rows; shorter ones end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), values.dtype)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)


def reference_directions(vectors: np.ndarray) -> np.ndarray:
    """Centres of groups of vectors that point the same way."""
    rows = unit(vectors)
    centres = rows[:1]
    while len(centres) < min(REFERENCES, len(rows)):
        centres = np.vstack((centres, rows[(rows @ centres.T).max(axis=1).argmin()]))
    for _ in range(8):
        nearest = (rows @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, rows)
        centres = np.where(np.any(sums, axis=1, keepdims=True), unit(sums), centres)
    return centres


def with_angles(vectors: DataFrame, width: int) -> DataFrame:
    """Vectors with their ``length`` and ``angles`` to the references, those of one direction side by side."""
    sample = vectors.select("parts").orderBy(F.xxhash64("vec_id", "parts")).limit(SAMPLE).toArrow()
    references = reference_directions(matrix(sample["parts"].combine_chunks(), width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = matrix(batch["parts"], width)
            angles = np.arccos(np.clip(unit(parts) @ references.T, -1, 1))
            lengths = np.linalg.norm(parts.astype(np.float64), axis=1)
            found = [lengths, angles.argmin(axis=1), pa.FixedSizeListArray.from_arrays(angles.ravel(), len(references)).cast(pa.list_(pa.float64()))]
            columns = [*batch.columns, *map(pa.array, found[:2]), found[2]]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "length", "nearest", "angles"])

    found = vectors.mapInArrow(measure, "vec_id long, label long, parts array<long>, length double, nearest long, angles array<double>")
    return found.sortWithinPartitions("nearest", F.array_min("angles"))


def to_block(rows: pa.RecordBatch | pa.Table, width: int) -> Block:
    column = lambda name: rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
    flat = [column(name).to_numpy(zero_copy_only=False) for name in ("vec_id", "label", "length")]
    angles = column("angles")
    return Block(flat[0], flat[1], matrix(column("parts"), width), flat[2], matrix(angles, len(angles[0]) if len(angles) else 0))


def score_bounds(some: Block, others: Block) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest inner product that each pair can have, from angles and lengths alone."""
    apart = np.zeros((len(some.ids), len(others.ids)))
    within = np.full_like(apart, np.pi)
    for a, b in zip(some.angles.T, others.angles.T, strict=True):
        np.maximum(apart, np.abs(a[:, None] - b), out=apart)
        total = a[:, None] + b
        np.minimum(within, np.minimum(total, 2 * np.pi - total), out=within)
    scale = some.lengths[:, None] * others.lengths
    slack = 2 * SLACK * scale + 0.01
    return np.cos(np.minimum(within + SLACK, np.pi)) * scale - slack, np.cos(np.maximum(apart - SLACK, 0)) * scale + slack


def highest_possible(some: Block, others: Block) -> float:
    """No pair of two blocks scores more."""
    apart = np.maximum(some.angles.min(0) - others.angles.max(0), others.angles.min(0) - some.angles.max(0)).max()
    return max(np.cos(max(apart - SLACK, 0)), 0) * some.lengths.max() * others.lengths.max() * (1 + SLACK) + 0.01


def inner_products(some: np.ndarray, others: np.ndarray, greatest: float) -> np.ndarray:
    """Exact for whole numbers: floating point is used only while no sum can reach 2**53."""
    if greatest < 2**52:
        return (some.astype(np.float64) @ others.T.astype(np.float64)).astype(np.int64)
    return some @ others.T


class Best:
    """The ``top`` highest scores of each slot so far; ties go to the smaller id."""

    def __init__(self, slots: int, top: int):
        self.top, self.least = top, np.full(slots, -np.inf)
        self.rows = np.zeros((3, 0), np.int64)

    def add(self, slot: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        rows = np.hstack((self.rows, np.stack((slot, vec_id, score))))
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, place < self.top]
        last = rows[:, place == self.top - 1]
        self.least[last[0]] = last[2]


def search(index: DataFrame, anchors: Block, low: np.ndarray, high: np.ndarray, same_label: bool, top: int) -> DataFrame:
    """For each anchor and each of its windows, a row of ``low`` and ``high``, the best vectors that score within.

    Returns ``slot`` (the window's place, row by row), ``vec_id`` and ``score``.
    """
    width, windows = anchors.parts.shape[1], low.shape[1]

    def meet(tile: Block, block: Block, at: np.ndarray, best: Best) -> None:
        least, most = score_bounds(tile, block)
        allowed = (tile.labels[:, None] == block.labels) == same_label
        allowed &= tile.ids[:, None] != block.ids
        wanted = np.maximum(low[at], best.least.reshape(low.shape)[at])
        overlap = np.zeros_like(allowed)
        for k in range(windows):
            overlap |= (most >= wanted[:, k, None]) & (least <= high[at][:, k, None])
        allowed &= overlap
        rows, columns = (np.flatnonzero(allowed.any(axis=axis)) for axis in (1, 0))
        if not len(rows):
            return
        scores = inner_products(tile.parts[rows], block.parts[columns], tile.lengths.max() * block.lengths.max())
        allowed = allowed[np.ix_(rows, columns)]
        for k in range(windows):
            a, b = np.nonzero(allowed & (scores >= wanted[rows, k, None]) & (scores <= high[at[rows], k, None]))
            if len(a):
                best.add(at[rows[a]] * windows + k, block.ids[columns[b]], scores[a, b])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(low.size, top)
        tiles = [np.arange(k, min(k + TILE, len(anchors.ids))) for k in range(0, len(anchors.ids), TILE)]
        for batch in batches:
            for first in range(0, len(batch), 2048):
                block = to_block(batch.slice(first, 2048), width)
                for at in tiles:
                    tile = anchors.part(at)
                    wanted = np.maximum(low[at], best.least.reshape(low.shape)[at]).min()
                    if highest_possible(tile, block) >= wanted:
                        meet(tile, block, at, best)
        yield pa.RecordBatch.from_arrays(list(map(pa.array, best.rows)), ["slot", "vec_id", "score"])

    found = index.mapInArrow(visit, "slot long, vec_id long, score long")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)


def hard_negatives(anchors: DataFrame, vectors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100) -> DataFrame:
    """The ``negatives`` best vectors of other labels that score ``low`` to ``high`` percent of each positive.

    Both inputs have ``vec_id``, ``label`` and ``parts``, an array of whole numbers
    (see ``whole_vectors``). Scores are inner products and must fit 64 bits. An anchor's
    positives are the ``positives`` highest-scoring vectors with its label; ties go to
    the smaller id, and no vector meets its own id. Rows that repeat an id, its label
    and its array count once. Rows with a null in these columns take no part, and a
    shorter array counts as filled up with zeros. Returns ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.
    """
    spark = vectors.sparkSession
    columns = [F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("parts").cast("array<long>").alias("parts")]
    vectors, anchors = (x.select(*columns).dropna().dropDuplicates() for x in (vectors, anchors))
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors = staged(vectors, "vectors")
    width = vectors.agg(F.max(F.size("parts"))).first()[0]
    if width is None:
        return spark.createDataFrame([], schema)
    index = staged(with_angles(vectors, width), "vectors-with-angles")
    asked = staged(index.join(anchors, ["vec_id", "label", "parts"], "left_semi"), "anchors")
    groups = asked.count() // ANCHORS + 1
    results = new_run_dir(spark, "hard-negatives")
    for group in range(groups):
        # A hash deals the anchors out evenly, so each group has about ANCHORS rows at most.
        some = asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).orderBy("nearest", "vec_id").toArrow()
        block = to_block(some, width)
        anyhow = np.full((len(block.ids), 1), np.inf)
        found = search(index, block, -anyhow, anyhow, True, positives).select("slot", "rank", "vec_id", "score").toPandas()
        positive = np.zeros((2, len(block.ids), positives), np.int64)
        positive[:, found["slot"], found["rank"] - 1] = found[["vec_id", "score"]].to_numpy().T
        # A place without a positive has a window that nothing fits.
        least, most = (np.full(positive[0].shape, x * np.inf) for x in (1, -1))
        score = found["score"].to_numpy()
        least[found["slot"], found["rank"] - 1] = -(-low * score // 100)
        most[found["slot"], found["rank"] - 1] = high * score // 100
        pairs = search(index, block, least, most, False, negatives)
        names = np.stack((np.repeat(block.ids, positives), *positive.reshape(2, -1)), axis=1)
        slots = spark.createDataFrame(pa.table([pa.array(np.arange(len(names))), *map(pa.array, names.T)], ["slot", "anchor_id", "positive_id", "positive_score"]))
        pairs = pairs.join(F.broadcast(slots), "slot")
        pairs = pairs.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        pairs.write.mode("append").parquet(results)
    return spark.read.schema(schema).parquet(results)


def whole_vectors(df: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``parts``: components of ``embedding`` times ``scale``, rounded down.

    Rows whose label or vector is null, or whose vector holds null or no finite number, are left out.
    """
    scaled = F.transform(F.col("embedding"), lambda x: F.lit(float(scale)) * x.cast("double"))
    usable = F.forall(scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.filter(F.col("label").isNotNull() & usable).select("vec_id", "label", F.transform(scaled, lambda x: F.floor(x)).alias("parts"))
