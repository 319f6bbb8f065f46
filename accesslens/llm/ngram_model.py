"""An n-gram language model in Elias-Fano levels that tasks map into memory.

Tasks count words and the words after them, and send the counts to the shard of
the first word. That is the only shuffle: a shard then has all that follows its
words, and thereby also how often each occurs, so it adds up its counts and writes
its part of the trie, words and their successors, in one go. A level is a monotone sequence in Elias-Fano form: the lower bits of each key as
they are, the higher ones as pointers in unary. Successors are numbered relative
to their context, and a search goes straight to the few keys with the same
higher bits. Beside each key stands its discounted log share in 16 bits.

Shards are files in the cluster's shared folder. Scoring maps them into memory,
so the model may be larger than a task's memory and grows with the corpus.
"""

from __future__ import annotations

import json
import os
import tempfile
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.text import Slab, mix, slabs, word_hashes
from accesslens.session import new_run_dir

END = np.uint64(0)
DISCOUNT = 0.75
STEP = 12 / 65535
TEXT_A_SHARD = 8 << 20
#: Bits by which a successor is known below its context.
SUCCESSOR_BITS = np.uint64(40)
TOKENS_A_PART = 3_000_000
SLAB_BYTES = 1 << 21

_ONES = np.array([bin(x).count("1") for x in range(256)], np.int64)


class EliasFano(NamedTuple):
    """A sorted sequence of distinct keys: ``low`` bits as they are, ``high`` bits in unary with a directory."""

    low: np.ndarray
    high: np.ndarray
    ranks: np.ndarray
    shift: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray, bits: int) -> EliasFano:
        """``keys`` are sorted and below 2 ** ``bits``."""
        spread = max(1, int(len(keys)).bit_length())
        shift = np.uint64(max(0, bits - spread))
        high = (keys >> shift).astype(np.int64)
        unary = np.zeros((1 << spread) + len(keys) + 16, np.uint8)
        unary[high + np.arange(len(keys))] = 1
        packed = np.packbits(unary, bitorder="little")
        low = keys & ((np.uint64(1) << shift) - np.uint64(1))
        kind = np.uint16 if shift <= 16 else np.uint32 if shift <= 32 else np.uint64
        zeros = np.cumsum(8 - _ONES[packed]) - (8 - _ONES[packed])
        return cls(low.astype(kind), packed, zeros.astype(np.uint32), np.array([shift]))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 if it is not there."""
        out = np.full(len(keys), -1, np.int64)
        if not len(self.low):
            return out
        shift = self.shift[0]
        high, low = (keys >> shift).astype(np.int64), keys & ((np.uint64(1) << shift) - np.uint64(1))
        # Keys with higher bits h stand between the zeros h - 1 and h of the unary part.
        at = np.zeros(len(keys), np.int64)
        after = np.flatnonzero(high > 0)
        byte = np.searchsorted(self.ranks, high[after].astype(np.uint32), "left") - 1
        left = high[after] - self.ranks[byte]
        value = self.high[byte].astype(np.int64)
        place = np.zeros(len(after), np.int64)
        for bit in range(8):
            left -= 1 - (value >> bit & 1)
            place += left > 0
        at[after] = byte * 8 + place + 1
        open_ = np.arange(len(keys))
        while len(open_):
            here = at[open_]
            open_ = open_[(self.high[here >> 3] >> (here & 7).astype(np.uint8)) & 1 == 1]
            rank = at[open_] - high[open_]
            hit = self.low[rank] == low[open_]
            out[open_[hit]] = rank[hit]
            open_ = open_[~hit]
            at[open_] += 1
        return out


def squeeze(logs: np.ndarray) -> np.ndarray:
    return np.clip(np.round(-logs / STEP), 0, 65535).astype(np.uint16)


def save(path: str, arrays: dict[str, np.ndarray]) -> None:
    """Write named arrays as one file: a line of JSON, then the arrays at offsets of 64 bytes.

    The file gets its name when it is whole, so a lost task leaves no half of it.
    """
    head, at = {}, 0
    for name, x in arrays.items():
        head[name] = (x.dtype.str, len(x), at)
        at += -(-x.nbytes // 64) * 64
    system, place = fs.FileSystem.from_uri(path)
    unfinished = f"{place}-{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished) as out:
        out.write(json.dumps(head).encode().ljust(4095) + b"\n")
        for x in arrays.values():
            out.write(x.tobytes().ljust(-(-x.nbytes // 64) * 64, b"\0"))
    system.move(unfinished, place)


@lru_cache(maxsize=4096)
def load(path: str) -> dict[str, np.ndarray]:
    """Map a file's arrays into memory, none for a shard without words.

    A file on remote storage is copied first, to a local file without a name.
    """
    system, place = fs.FileSystem.from_uri(path)
    if system.get_file_info(place).type == fs.FileType.NotFound:
        return {}
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(place, np.uint8, "r")
    else:
        with tempfile.TemporaryFile() as local, system.open_input_stream(place) as source:
            while part := source.read(1 << 24):
                local.write(part)
            local.flush()
            data = np.memmap(local, np.uint8, "r")
    head = json.loads(data[:4096].tobytes())
    return {name: data[4096 + at : 4096 + at + size * np.dtype(kind).itemsize].view(kind) for name, (kind, size, at) in head.items()}


class Model(NamedTuple):
    folder: str
    shard_bits: int
    tokens: int
    words: int


def tokens_of(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and then its end, the token before each (the end, for the first), and the bounds."""
    words, hashes = word_hashes(slab)
    bounds = words.bounds + np.arange(len(words.bounds))
    tokens = np.full(bounds[-1], END)
    inner = np.ones(bounds[-1], bool)
    inner[bounds[1:] - 1] = False
    tokens[inner] = np.maximum(hashes, np.uint64(1))
    return tokens, np.concatenate(([END], tokens[:-1])), bounds


def count_pairs(texts: DataFrame, bits: int) -> DataFrame:
    """Counts of words after words, one row for each ``shard`` and few million tokens.

    A row holds its ``contexts`` in order, how many ``successors`` each has, and for all
    of them the ``words`` and ``counts``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for slab in slabs(batch["text"], SLAB_BYTES):
                tokens, before, _ = tokens_of(slab)
                parts.append((before, tokens))
                size += len(tokens)
                if size > TOKENS_A_PART:
                    yield folded(parts)
                    parts, size = [], 0
        if parts:
            yield folded(parts)

    def folded(parts: list) -> pa.RecordBatch:
        before, words = (np.concatenate(x) for x in zip(*parts, strict=True))
        before, words, counts = added_up(before, words, np.ones(len(words), np.uint32))
        first = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
        contexts, sizes = before[first], np.diff(np.append(first, len(before))).astype(np.uint32)
        shard = (contexts >> np.uint64(64 - bits)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1]))
        outer = np.append(starts, len(contexts))
        inner = np.append(first[starts], len(before))
        cut = lambda x, at: pa.array([x[a:b].tobytes() for a, b in pairwise(at)], pa.binary())
        columns = [pa.array(shard[starts], pa.int32()), cut(contexts, outer), cut(sizes, outer), cut(words, inner), cut(counts, inner)]
        return pa.RecordBatch.from_arrays(columns, ["shard", "contexts", "successors", "words", "counts"])

    return texts.select("text").mapInArrow(count, "shard int, contexts binary, successors binary, words binary, counts binary")


def added_up(before: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct pair once, in order of its first word, with the sum of its counts."""
    _, first, which = np.unique(mix(before) * np.uint64(3) + words, return_index=True, return_inverse=True)
    sums = np.bincount(which, counts, len(first)).astype(np.uint32)
    order = np.argsort(before[first])
    return before[first][order], words[first][order], sums[order]


def learn_grams(texts: DataFrame) -> Model:
    """Count all words and pairs of ``text`` and write the model to the shared folder.

    Every word and every pair stays, also those seen once. The discount of the
    pairs goes to the words alone.
    """
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(1, int(np.ceil(np.log2(max(2, size / TEXT_A_SHARD)))))
    folder = new_run_dir(spark, "ngram-model")
    if ":" not in folder:
        folder = "file://" + os.path.abspath(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, shard = [], None
        for batch in batches:
            for row in batch.to_pylist():
                shard = row.pop("shard")
                kinds = {"contexts": np.uint64, "successors": np.uint32, "words": np.uint64, "counts": np.uint32}
                x = {name: np.frombuffer(row[name], kind) for name, kind in kinds.items()}
                parts.append((np.repeat(x["contexts"], x["successors"]), x["words"], x["counts"]))
        if parts:
            pairs = added_up(*(np.concatenate(x) for x in zip(*parts, strict=True)))
            save(f"{folder}-{shard}", build_shard(*pairs, bits))
            sizes = [len(np.unique(pairs[0])), int(pairs[2].sum())]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in sizes], ["words", "tokens"])

    shards = count_pairs(texts, bits).repartitionById(1 << bits, "shard").mapInArrow(write, "words long, tokens long")
    found = shards.agg(F.coalesce(F.sum("words"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    return Model(folder, bits, found[1], found[0])


def word_log(counts: np.ndarray, model: Model) -> np.ndarray:
    """log10 probability of words alone, with half a count added to each."""
    return np.log10((counts + 0.5) / (model.tokens + 0.5 * (model.words + 1)))


def build_shard(before: np.ndarray, words: np.ndarray, counts: np.ndarray, bits: int) -> dict[str, np.ndarray]:
    """The levels of one shard: its words with their counts, and their successors, numbered below each word."""
    keys, first, own = np.unique(before, return_index=True, return_inverse=True)
    total = np.add.reduceat(counts.astype(np.int64), first)
    pointers = np.append(first, len(before)).astype(np.uint32)
    number = successor_numbers(pointers, own, words)
    order = np.argsort(number)
    levels = {
        "word": EliasFano.build(keys & ((np.uint64(1) << np.uint64(64 - bits)) - np.uint64(1)), 64 - bits),
        "pair": EliasFano.build(number[order], int(SUCCESSOR_BITS) + len(words).bit_length()),
    }
    arrays = {f"{name}.{part}": np.asarray(x) for name, level in levels.items() for part, x in zip(level._fields, level, strict=True)}
    share = (counts - DISCOUNT) / total[own]
    rest = DISCOUNT * np.diff(pointers) / total
    return arrays | {"word.pointer": pointers, "pair.log": squeeze(np.log10(share[order])), "word.rest": squeeze(np.log10(rest)), "word.count": total}


def successor_numbers(pointers: np.ndarray, place: np.ndarray, words: np.ndarray) -> np.ndarray:
    """The number of each word below the context at ``place``.

    ``pointers`` say where each context's successors begin. Their hashes are spread over
    as many places as there are successors, so numbers are even throughout the level and
    a search meets few neighbours, however many successors a context has.
    """
    begin, end = (pointers[place + k].astype(np.uint64) for k in (0, 1))
    return (begin << SUCCESSOR_BITS) + (words >> np.uint64(64) - SUCCESSOR_BITS) * (end - begin)


def score_tokens(model: Model, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Training count of each token and log10 probability after the one before it (the end, for the first)."""
    which, words = pd.factorize(np.append(tokens, END))
    counts, rest = np.zeros(len(words), np.int64), np.ones(len(words))
    pair, distinct = pd.factorize(np.roll(which, 1)[:-1] * len(words) + which[:-1])
    order = np.argsort(words[distinct // len(words)])
    context, last = np.divmod(distinct[order], len(words))
    share = np.zeros(len(distinct))
    by_word = np.argsort(words)
    edges = np.arange(1 << model.shard_bits, dtype=np.uint64) << np.uint64(64 - model.shard_bits)
    of_words, of_pairs = (np.append(np.searchsorted(x, edges), len(x)) for x in (words[by_word], words[context]))
    for shard in np.flatnonzero(np.diff(of_words)).tolist():
        arrays = load(f"{model.folder}-{shard}")
        if not arrays:
            continue
        word, pairs = (EliasFano(*(arrays[f"{n}.{part}"] for part in EliasFano._fields)) for n in ("word", "pair"))
        own = by_word[of_words[shard] : of_words[shard + 1]]
        at = np.full(len(words), -1)
        at[own] = place = word.find(words[own] & ((np.uint64(1) << np.uint64(64 - model.shard_bits)) - np.uint64(1)))
        own, place = own[place >= 0], place[place >= 0]
        counts[own] = arrays["word.count"][place]
        rest[own] = 10 ** (-STEP * arrays["word.rest"][place])
        mine = np.arange(of_pairs[shard], of_pairs[shard + 1])
        mine = mine[at[context[mine]] >= 0]
        found = pairs.find(successor_numbers(arrays["word.pointer"], at[context[mine]], words[last[mine]]))
        share[order[mine[found >= 0]]] = 10 ** (-STEP * arrays["pair.log"][found[found >= 0]])
    context, last = np.divmod(distinct, len(words))
    logs = np.log10(share + rest[context] * 10 ** word_log(counts[last], model))
    return counts[which[:-1]], logs[pair]


def score_texts(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every whole text.

    Tokens are the words, A-Z lower-cased, and one end. ``base_score`` sums the
    log10 probabilities of the tokens alone, ``score`` those after the token
    before. Null, empty and blank texts are an end alone. Repeated rows and null
    ids come back as they came. A model of no text at all scores by the same
    formulas with all counts zero.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1), SLAB_BYTES):
                tokens, _, bounds = tokens_of(slab)
                counts, logs = score_tokens(model, tokens)
                sizes = np.diff(bounds)
                sums = [np.add.reduceat(x, bounds[:-1]) for x in ((counts > 0).astype(np.int64), word_log(counts, model), logs)]
                columns = [sizes, sums[0], np.full(len(sizes), model.tokens), sums[1], sums[2]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(slab.first, len(sizes)), *map(pa.array, columns)],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(score, "id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
