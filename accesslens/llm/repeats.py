"""Removal of repeated passages, by grouping equal stretches and sorting what is left of the text.

A byte goes when a string of ``length`` bytes around it also starts earlier in
the corpus. Sorting every suffix of a large corpus would move each byte a
hundred times, so most of the text is ruled out first:

1. Every window of ``length`` bytes names one of its short substrings, the one
   with the smallest hash, as its anchor. Equal windows name equal anchors at
   the same offset. A run of windows with the same anchor is a context, and
   contexts are all that is shuffled: a fixed-size record for about 40 bytes.
2. Of contexts with the same bytes, the first stays and the others are repeats
   as a whole. Each task folds its own copies before the shuffle.
3. An anchor that is left with several different contexts marks the edge of a
   copied passage. Only these contexts are fetched as text. Their windows are
   sorted, and one that equals an earlier one is a repeat.
4. Removed spans go back to their documents by a join.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import staged
from accesslens.llm.text import Slab, mix, prefix_hash, slabs, span_hash

ANCHOR_BYTES = 24
BLOCK_BYTES = 1 << 20
CONTEXT = "anchor long, context long, id long, fold long, start long, size int, repeat boolean"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values, in time that does not depend on the width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def find_contexts(slab: Slab, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, context hash, text, first byte and byte count of every context of a slab."""
    n = len(slab.data)
    if n < length:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none
    sums = prefix_hash(slab.data)
    at = np.arange(n - ANCHOR_BYTES + 1)
    hashes = span_hash(sums, at, at + ANCHOR_BYTES)
    bits = np.uint64(int(n).bit_length())
    least = sliding_least((hashes >> bits << bits) | at.astype(np.uint64), length - ANCHOR_BYTES + 1)
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    counts = np.diff(slab.offsets)
    text = np.repeat(np.arange(len(counts)), counts)[: len(anchors)]
    whole = np.arange(len(anchors)) + length <= slab.offsets[text + 1]
    changes = np.ones(len(anchors), bool)
    changes[1:] = (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1])
    starts = np.flatnonzero(changes & whole)
    # Windows that reach into the next text come last in their text, so a run ends there or at the next change.
    ends = np.flatnonzero(whole & np.append(changes[1:] | ~whole[1:], True))
    size = ends - starts + length
    place = anchors[starts]
    context = mix(span_hash(sums, starts, starts + size) + (place - starts).astype(np.uint64))
    return hashes[place].view(np.int64), context.view(np.int64), text[starts], starts - slab.offsets[text[starts]], size


def contexts(texts: DataFrame, length: int) -> DataFrame:
    """The contexts of every text; ``repeat`` marks those that the task has seen before."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, folds = (batch.column(k).to_numpy() for k in (0, 1))
            parts = []
            for slab in slabs(batch.column(2)):
                anchor, context, text, start, size = find_contexts(slab, length)
                parts.append((anchor, context, ids[slab.first + text], folds[slab.first + text], start, size))
            if not parts:
                continue
            anchor, context, row_id, fold, start, size = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.lexsort((start, fold, row_id, context))
            repeat = np.zeros(len(order), bool)
            same = (context[order][1:] == context[order][:-1]) & (anchor[order][1:] == anchor[order][:-1])
            again = (row_id[order][1:] != row_id[order][:-1]) | (start[order][1:] != start[order][:-1]) | (fold[order][1:] != fold[order][:-1])
            repeat[order[1:]] = same & again
            # A known repeat needs no group any more: spread it by its own place.
            anchor = np.where(repeat, mix((row_id + start).view(np.uint64)).view(np.int64), anchor)
            columns = [anchor, context, row_id, fold, start, size.astype(np.int32), repeat]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["anchor", "context", "id", "fold", "start", "size", "repeat"])

    return texts.mapInArrow(find, CONTEXT)


def repeated_windows(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the windows that begin at the ascending ``starts`` also begin at an earlier one.

    Sorts the windows as suffixes by doubling ranks. Suffixes that agree in
    ``length`` bytes keep their order in the text, so a repeat stands right behind
    an equal window that starts earlier.
    """
    padded = np.concatenate((data, np.zeros(8 + length, np.uint8)))
    key = np.zeros(len(data) + length, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + len(key)]
    depth = 8
    while True:
        rank = np.unique(key, return_inverse=True)[1].astype(np.uint64)
        if 2 * depth >= length:
            break
        key = (rank << np.uint64(32)) | np.concatenate((rank[depth:], np.zeros(depth, np.uint64)))
        depth *= 2
    key = (rank[starts] << np.uint64(32)) | rank[starts + length - depth]
    order = np.argsort(key, kind="stable")
    out = np.zeros(len(starts), bool)
    out[order[1:]] = key[order][1:] == key[order][:-1]
    return out


def edge_texts(packed: DataFrame, edges: DataFrame, length: int, crowd: int) -> DataFrame:
    """The bytes of contexts that share an anchor but differ.

    An anchor with more than ``crowd`` of them, as at the edges of a passage that
    a good part of all documents quote, would not fit one task. Its contexts are
    cut into single windows, which are grouped by their own bytes instead, and
    each task hands on only the first of its equal windows.
    """
    crowds = edges.groupBy("anchor").agg((F.count("*") > crowd).alias("crowded")).filter("crowded")
    edges = edges.join(crowds, "anchor", "left").select("id", "fold", F.struct("start", "size", "anchor", F.col("crowded").isNotNull().alias("crowded")).alias("span"))
    wanted = edges.groupBy("id", "fold").agg(F.collect_list("span").alias("spans"))

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, singles = [], {}
            for row_id, fold, text, spans in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                text = pa.decompress(text[8:], int.from_bytes(text[:8], "little"), "zstd", asbytes=True)
                for span in spans:
                    start, size = span["start"], span["size"]
                    if not span["crowded"]:
                        rows.append((span["anchor"], row_id, fold, start, text[start : start + size], size))
                        continue
                    for at in range(start, start + size - length + 1):
                        place, window = (row_id, fold, at), text[at : at + length]
                        first = singles.setdefault(window, place)
                        if place < first:
                            singles[window], place, first = place, first, place
                        if place != first:  # known to be a repeat: no bytes, and no group
                            rows.append((row_id + at, *place, None, length))
            for window, place in singles.items():
                anchor = int.from_bytes(hashlib.blake2b(window, digest_size=8).digest(), "little", signed=True)
                rows.append((anchor, *place, window, length))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32())
            columns = [pa.array([row[k] for row in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "id", "fold", "start", "bytes", "size"])

    found = packed.select("id", "fold", "packed").join(wanted, ["id", "fold"])
    return found.mapInArrow(fetch, "anchor long, id long, fold long, start long, bytes binary, size int")


def edge_repeats(edges: DataFrame, length: int) -> DataFrame:
    """Spans to remove inside contexts that share an anchor but differ."""

    def solve(rows: dict[tuple, bytes]) -> list[tuple]:
        places = sorted(rows)
        texts = [rows[place] for place in places]
        sizes = np.array([len(x) for x in texts])
        windows = sizes - length + 1
        context = np.repeat(np.arange(len(texts)), windows)
        inner = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
        starts = (np.cumsum(sizes) - sizes)[context] + inner
        again = repeated_windows(np.frombuffer(b"".join(texts), np.uint8), starts, length)
        change = np.ones(len(context) + 1, bool)
        change[1:-1] = (again[1:] != again[:-1]) | (context[1:] != context[:-1])
        change = np.flatnonzero(change)
        runs = [(a, b) for a, b in zip(change[:-1].tolist(), change[1:].tolist(), strict=True) if again[a]]
        return [(*places[context[a]][:2], places[context[a]][2] + int(inner[a]), b - a - 1 + length) for a, b in runs]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def table(found: list[tuple]) -> pa.RecordBatch:
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32())
            return pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)], ["id", "fold", "start", "size"])

        rows: dict[tuple, bytes] = {}
        size, last = 0, None
        for batch in batches:
            known = batch.filter(batch["bytes"].is_null())
            yield known.select(["id", "fold", "start", "size"])
            batch = batch.filter(batch["bytes"].is_valid())
            for anchor, text, *place in zip(*(batch[c].to_pylist() for c in ("anchor", "bytes", "id", "fold", "start")), strict=True):
                if anchor != last and size > BLOCK_BYTES:
                    yield table(solve(rows))
                    rows, size = {}, 0
                rows[tuple(place)] = text
                size, last = size + len(text), anchor
        if rows:
            yield table(solve(rows))

    return edges.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(spans, "id long, fold long, start long, size int")


def repeated_spans(texts: DataFrame, packed: DataFrame, length: int, crowd: int) -> DataFrame:
    """Spans ``(id, fold, start, size)`` that also start earlier; they may overlap."""
    same = Window.partitionBy("anchor", "context").orderBy("repeat", "id", "fold", "start")
    alike = Window.partitionBy("anchor")
    found = contexts(texts, length).withColumn("nth", F.rank().over(same))
    found = found.withColumn("low", F.min("context").over(alike)).withColumn("high", F.max("context").over(alike))
    found = found.withColumn("whole", F.expr("repeat OR nth > 1")).filter("whole OR low <> high")
    found = staged(found.select("anchor", "id", "fold", "start", "size", "whole"), "contexts")
    edges = edge_texts(packed, found.filter("NOT whole"), length, crowd)
    return found.filter("whole").select("id", "fold", "start", "size").union(edge_repeats(edges, length))


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100, crowd: int = 20_000) -> DataFrame:
    """Cut out of each text every byte covered by a string of ``length`` bytes that starts earlier.

    Earlier means a smaller id, or the same text and an earlier byte. Strings
    are judged on the input, not on what is left of it, and never cross texts.
    Returns the columns of ``docs`` but the text as struct ``row`` (so that no
    name can clash), and for each row ``n_bytes``, ``n_removed``, ``n_spans`` (maximal
    removed runs), ``kept`` (the remaining bytes) and ``kept_sha256``.

    Null counts as the empty text, and a null id as smaller than all others.
    Rows that repeat both id and text count as one text and share its result;
    different texts under one id are ordered by their checksum.
    """
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    texts = docs.select(key.alias("id"), F.crc32(text).alias("fold"), text.alias("text"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column], F.lit(0).alias("_"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [x.as_buffer() for x in batch["text"].cast(pa.binary())]
            packed = [len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in raw]
            columns = [batch["row"], batch["id"], batch["fold"], pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "id", "fold", "packed"])

    whole = docs.select(rest.alias("row"), key.alias("id"), F.crc32(text).alias("fold"), text.alias("text"))
    kind = whole.schema["row"].dataType.simpleString()
    packed = whole.mapInArrow(pack, whole.select("row", "id", "fold", F.lit(b"").alias("packed")).schema)
    spans = repeated_spans(texts, packed, length, crowd)
    spans = spans.groupBy("id", "fold").agg(F.collect_list(F.struct("start", "size")).alias("spans"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for text, spans in zip(batch["packed"].to_pylist(), batch["spans"], strict=True):
                text = np.frombuffer(pa.decompress(text[8:], int.from_bytes(text[:8], "little"), "zstd", asbytes=True), np.uint8)
                change = np.zeros(len(text) + 1, np.int64)
                if spans.is_valid:
                    start, size = (x.to_numpy() for x in spans.values.flatten())
                    np.add.at(change, start, 1)
                    np.add.at(change, start + size, -1)
                gone = np.cumsum(change[:-1]) > 0
                kept = text[~gone].tobytes()
                n_spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                found.append((len(text), int(gone.sum()), n_spans, kept, hashlib.sha256(kept).hexdigest()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
            columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch["row"], *columns], ["row", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    schema = f"row {kind}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return packed.join(spans, ["id", "fold"], "left").select("row", "packed", "spans").mapInArrow(cut, schema)
