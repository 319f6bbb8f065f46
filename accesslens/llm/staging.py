"""Written intermediate tables, fixed-size summaries and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from accesslens.llm.text import mix
from accesslens.session import new_run_dir

SLICES = 16


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the cluster's shared folder and read it back.

    Later steps then start from files that survive a lost executor, and a
    column that is drawn anew in each run, such as a generated id, stays fixed.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def add_up(df: DataFrame, size: int, fill: Callable[[pa.RecordBatch, np.ndarray], None], kind: type = np.int64, add: np.ufunc = np.add) -> np.ndarray:
    """Sum a fixed-size table of counts over all rows of a DataFrame.

    ``fill`` adds a batch to the task's counts. Tasks hand on their counts in
    slices that are summed in parallel, so only ``size`` numbers in all reach
    the caller, however many rows there are. ``kind`` is the type of a number,
    and ``add`` may join two tables in another way than by their sum.
    """
    width = size // SLICES
    schema = "slice int, counts binary"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, kind)
        for batch in batches:
            fill(batch, counts)
        if counts.any():
            yield sliced({k: counts[k * width : (k + 1) * width] for k in range(SLICES)})

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"].to_pylist(), batch["counts"], strict=True):
                counts = np.frombuffer(counts.as_buffer(), kind)
                sums[k] = add(sums[k], counts) if k in sums else counts
        if sums:
            yield sliced(sums)

    def sliced(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), pa.array([x.tobytes() for x in parts.values()], pa.binary())],
            ["slice", "counts"],
        )

    out = np.zeros(size, kind)
    # Collected rows would be copied about ten times on the way, Arrow batches only a few times.
    found = df.mapInArrow(count, schema).repartition(SLICES, "slice").mapInArrow(total, schema).toArrow()
    for k, counts in zip(found["slice"].to_pylist(), found["counts"], strict=True):
        out[k * width : (k + 1) * width] = np.frombuffer(counts.as_buffer(), kind)
    return out


def id_places(ids: np.ndarray, size: int) -> np.ndarray:
    """The places of ids in a membership table with ``size`` places, a power of two."""
    return (mix(ids.astype(np.int64).view(np.uint64)) & np.uint64(size - 1)).astype(np.int64)


def membership(ids: DataFrame, size: int = 1 << 22) -> np.ndarray:
    """A table of ``size`` flags that is true at the place of every id in the first column.

    It can only say that an id is surely absent; the joins behind it decide.
    Eight flags share a byte from the start, so the table stays small wherever it travels.
    """

    def mark(batch: pa.RecordBatch, flags: np.ndarray) -> None:
        at = id_places(batch.column(0).fill_null(0).to_numpy(), size)
        np.bitwise_or.at(flags, at >> 3, (128 >> (at & 7)).astype(np.uint8))

    return add_up(ids.coalesce(SLICES), size // 8, mark, np.uint8, np.bitwise_or)


def may_hold(flags: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which ids a table made by ``membership`` may hold."""
    at = id_places(ids, len(flags) * 8)
    return (flags[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """Connected components of links ``(a, b)`` as ``(node, component)``, the smallest node naming each.

    Alternates two steps that hang each node's neighbours below their smallest
    one, first the larger and then the smaller neighbours. The number of steps
    grows with the logarithm of the longest chain, the number of rows never
    grows, and a node with very many links is folded before each shuffle.
    """

    def state(links: DataFrame) -> Row:
        return links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    # Each half of a step starts from files, as a plan that holds its own input twice costs the driver much memory.
    links = staged(links.filter("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), label)
    before, after = None, state(links)
    while before != after:
        # Many small broadcasts, one after another, would pile up on the driver: hence the merge joins.
        # In a link, ``a`` is always the larger node. Both of its directions come from one row, as each union would double the plan.
        least = links.selectExpr("inline(array(struct(a, b), struct(b AS a, a AS b)))").groupBy("a").agg(F.min("b").alias("m"))
        least = least.select("a", F.least("a", "m").alias("m"))
        links = links.toDF("b", "a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = staged(links.distinct(), label)
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        below = links.join(least.hint("merge"), "a").selectExpr("inline(array(struct(b AS a, m AS b), struct(a, m AS b)))")
        links = staged(below.filter("a <> b").distinct(), label)
        before, after = after, state(links)
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
