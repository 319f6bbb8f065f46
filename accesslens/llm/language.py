"""Language identification that looks at words first and backs off to shorter and shorter character n-grams.

The model holds log frequencies by language of the words and of the character
n-grams that make up at least ``MIN_SHARE`` of the words or n-grams of their
length in any one language, so a language with little text keeps its evidence.
There can be no more than 1 / ``MIN_SHARE`` of each for a language, so the model's
size is bounded whatever the corpus holds; the counts behind it cover all labelled
texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import staged
from accesslens.llm.text import LOWER, Slab, Words, prefix_hash, slabs, span_hash, split_words

LONGEST = 5
MIN_SHARE = 5e-6
UNKNOWN = "und"


class Model(NamedTuple):
    """``keys[n]`` (sorted) and ``logs[n]`` (key by language) of words, n = 0, and n-grams of n characters."""

    languages: list[str]
    keys: list[np.ndarray]
    logs: list[np.ndarray]


def ngrams(slab: Slab, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of the n-grams of characters inside each span, and the span each belongs to."""
    opens = np.append(np.flatnonzero((slab.data & 0xC0) != 0x80), len(slab.data))
    first, last = np.searchsorted(opens, starts), np.searchsorted(opens, ends)
    counts = np.maximum(last - first - n + 1, 0)
    span = np.repeat(np.arange(len(starts)), counts)
    at = first[span] + np.arange(len(span)) - np.repeat(np.cumsum(counts) - counts, counts)
    return span_hash(sums, opens[at], opens[at + n]), span


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(keys, return_inverse=True)
    return keys, np.bincount(place, weights=counts, minlength=len(keys)).astype(np.int64)


def distinct_words(slab: Slab) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words, running sums, and the distinct words: fingerprint, a first occurrence, and which one each word is."""
    words = split_words(slab)
    sums = prefix_hash(LOWER[slab.data])
    keys, first, which = np.unique(span_hash(sums, words.starts, words.ends), return_index=True, return_inverse=True)
    return words, sums, keys, first, which


def language_counts(labelled: DataFrame) -> DataFrame:
    """``n``, ``key``, ``lang``, ``count`` over all labelled texts (columns ``text``, ``lang``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = batch["lang"].dictionary_encode()
            names, codes = encoded.dictionary, encoded.indices.to_numpy()
            parts: dict[tuple[int, int], list] = {}
            for slab in slabs(batch["text"]):
                words, sums, keys, first, which = distinct_words(slab)
                code = np.repeat(codes[slab.first : slab.first + len(slab.offsets) - 1], np.diff(words.bounds))
                for lang in np.unique(code):
                    counts = np.bincount(which[code == lang], minlength=len(keys))
                    own = np.flatnonzero(counts)
                    parts.setdefault((0, lang), []).append((keys[own], counts[own]))
                    starts, ends = words.starts[first[own]], words.ends[first[own]]
                    for n in range(1, LONGEST + 1):
                        grams, span = ngrams(slab, sums, starts, ends, n)
                        parts.setdefault((n, lang), []).append(summed(grams, counts[own][span]))
            for (n, lang), found in parts.items():
                keys, counts = summed(*(np.concatenate(x) for x in zip(*found, strict=True)))
                columns = [np.full(len(keys), n, np.int32), keys.view(np.int64), pa.repeat(names[lang], len(keys)), counts]
                yield pa.RecordBatch.from_arrays([pa.array(x) if isinstance(x, np.ndarray) else x for x in columns], ["n", "key", "lang", "count"])

    counted = labelled.select("text", "lang").mapInArrow(count, "n int, key long, lang string, count long")
    return counted.groupBy("n", "key", "lang").agg(F.sum("count").alias("count"))


def learn_languages(labelled: DataFrame) -> Model:
    """Count all labelled texts and keep what is frequent enough in some language to matter."""
    counts = staged(language_counts(labelled), "language-counts")
    sizes = counts.groupBy("n", "lang").agg(F.sum("count").alias("size"))
    frequent = F.max(F.col("count") >= MIN_SHARE * F.col("size")).alias("frequent")
    by_key = counts.join(F.broadcast(sizes), ["n", "lang"]).groupBy("n", "key").agg(frequent, F.map_from_entries(F.collect_list(F.struct("lang", "count"))).alias("by"))
    totals = {(r["n"], r["lang"]): r["size"] for r in sizes.collect()}
    languages = sorted({lang for _, lang in totals})
    kept = by_key.filter("frequent").select("n", "key", F.array(*[F.coalesce(F.col("by")[x], F.lit(0)) for x in languages] or [F.lit(0)]).alias("counts"))
    kept = kept.toArrow()
    kinds, hashes = kept["n"].to_numpy(), kept["key"].to_numpy().view(np.uint64)
    found = kept["counts"].combine_chunks().flatten().to_numpy().reshape(len(kinds), max(1, len(languages)))
    keys, logs = [], []
    for n in range(LONGEST + 1):
        own = np.flatnonzero(kinds == n)
        own = own[np.argsort(hashes[own])]
        size = np.array([totals.get((n, x), 0) for x in languages] or [0])
        keys.append(hashes[own])
        logs.append(np.log((found[own] + 0.5) / (size + 0.5 * (len(own) + 1))).astype(np.float32))
    return Model(languages, keys, logs)


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def word_scores(model: Model, slab: Slab) -> tuple[Words, np.ndarray]:
    """Log frequency by language of each word: its own if known, else the mean of the longest known n-grams."""
    words, sums, keys, first, which = distinct_words(slab)
    scores = np.zeros((len(keys), max(1, len(model.languages))), np.float32)
    at, known = look_up(model.keys[0], keys)
    scores[known] = model.logs[0][at[known]]
    for n in range(LONGEST, 0, -1):
        open_ = np.flatnonzero(~known)
        grams, span = ngrams(slab, sums, words.starts[first[open_]], words.ends[first[open_]], n)
        at, hit = look_up(model.keys[n], grams)
        counts = np.bincount(span[hit], minlength=len(open_))
        for k in range(len(model.languages)):
            total = np.bincount(span[hit], weights=model.logs[n][at[hit], k], minlength=len(open_))
            scores[open_, k] = total / np.maximum(counts, 1)
        known[open_[counts > 0]] = True
    return words, scores[which]


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Language of every whole text: ``id``, ``lang_pred``, ``score``.

    ``score`` is the share of the best language when the mean scores of all are
    weighed against each other. A text that is null or has no letter, or any
    text if nothing was learned, is ``und`` with score 0. Ties go to the first
    language by name. Repeated rows and null ids come back as they came.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, shares = [], []
            for slab in slabs(batch.column(1)):
                words, scores = word_scores(model, slab)
                totals = np.concatenate((np.zeros((1, scores.shape[1])), np.cumsum(scores, axis=0, dtype=np.float64)))
                means = (totals[words.bounds[1:]] - totals[words.bounds[:-1]]) / np.maximum(np.diff(words.bounds), 1)[:, None]
                weights = np.exp(means - means.max(axis=1, keepdims=True))
                best = means.argmax(axis=1)
                for i, (a, b) in enumerate(zip(slab.offsets[:-1], slab.offsets[1:], strict=True)):
                    letters = model.languages and any(map(str.isalpha, slab.data[a:b].tobytes().decode("utf-8", "replace")))
                    names.append(model.languages[best[i]] if letters else UNKNOWN)
                    shares.append(float(weights[i, best[i]] / weights[i].sum()) if letters else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(shares, pa.float64())], ["id", "lang_pred", "score"])

    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return texts.mapInArrow(judge, "id long, lang_pred string, score double")
