"""Licence of every file in a tree: by its own text, or from the nearest directory above that has one.

Templates are whole licence texts, standard file headers and one-line notices.
In each file the run of lines that looks most like a template is found first: a
word of the template speaks for its line and any other word against it, so the run
with the largest sum is the header or licence, without a title, a copyright line
or code around it. The cosine of its TF-IDF vector with the template's decides.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.decontaminate import GAPS
from accesslens.llm.license_texts import TEMPLATES
from accesslens.llm.staging import add_up, staged
from accesslens.llm.text import LOWER, Slab, prefix_hash, slabs, span_hash, split_words

LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-.][-.a-z0-9]+)?$"
PLACES = 1 << 12


def line_words(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprints of all words, the line each is on, and the first line of each text. An unused line parts two texts."""
    words = split_words(slab, GAPS)
    breaks = np.zeros(len(slab.data) + 1, np.int64)
    breaks[1:] = slab.data == 10
    breaks[slab.offsets] += 2
    lines = np.cumsum(breaks)
    return span_hash(prefix_hash(LOWER[slab.data]), words.starts, words.ends), lines[words.starts], lines[slab.offsets]


def best_runs(gains: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line the largest sum of a run of lines that ends with it, and the run's first line."""
    sums = np.concatenate(([0.0], np.cumsum(gains)))
    low = np.minimum.accumulate(sums[:-1])
    first = np.maximum.accumulate(np.where(sums[:-1] == low, np.arange(len(gains)), 0))
    return sums[1:] - low, first


class Matcher:
    """Templates as TF-IDF vectors over their own words; ``sums`` says on how many lines of all files each word stands."""

    def __init__(self, templates: Mapping[str, Sequence[str]]):
        self.names = [name for name in sorted(templates) for _ in templates[name]]
        own = next(slabs(pa.array([text for name in sorted(templates) for text in templates[name]]), 1 << 30))
        words = split_words(own, GAPS)
        hashes = line_words(own)[0]
        self.vocabulary, at = np.unique(hashes, return_inverse=True)
        if len(self.vocabulary) >= PLACES:
            raise ValueError("the templates have too many different words")
        self.counts = np.zeros((len(self.names), len(self.vocabulary)))
        np.add.at(self.counts, (np.repeat(np.arange(len(self.names)), np.diff(words.bounds)), at), 1)
        head = own.data[words.starts]
        self.numbers = np.unique(at[(head >= 48) & (head <= 57)])

    def known(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return at, self.vocabulary[at] == words

    def weigh(self, sums: np.ndarray) -> None:
        """Set the weights from line counts; the last of ``sums`` counts all lines."""
        self.strange = 1 + float(np.log(sums[-1] + 2))
        self.rarity = 1 + np.log((sums[-1] + 2) / (sums[: len(self.vocabulary)] + 1))
        # A common number still tells two versions of a licence apart.
        self.rarity[self.numbers] = self.strange
        self.gains = np.where(self.counts > 0, self.rarity, -self.rarity / 2)
        self.enough = (self.counts * self.rarity).sum(axis=1) / 2
        weights = self.counts * self.rarity
        self.weights = weights / np.sqrt((weights**2).sum(axis=1, keepdims=True))

    def candidates(self, at: np.ndarray, hit: np.ndarray, lines: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Texts of a slab with a run of lines that could be enough for some template."""
        gains = np.bincount(lines, weights=np.where(hit, self.gains.max(axis=0)[at], -self.strange / 2), minlength=first[-1] + 1)
        gains[first - 1] = -np.abs(gains).sum() - 1
        ends = np.flatnonzero(best_runs(gains)[0] >= self.enough.min())
        return np.unique(np.searchsorted(first, ends, "right") - 1)

    def best(self, words: np.ndarray, lines: np.ndarray) -> tuple[float, int]:
        """The highest cosine of a run of lines with its template, and the template, for the words of one text."""
        at, hit = self.known(words)
        lines = lines - lines[0]
        found = (0.0, 0)
        for k, gains in enumerate(self.gains):
            rise, first = best_runs(np.bincount(lines, weights=np.where(hit, gains[at], -self.strange / 2)))
            end = int(rise.argmax())
            if rise[end] < self.enough[k]:
                continue
            a, b = np.searchsorted(lines, (first[end], end + 1))
            ours = np.bincount(at[a:b][hit[a:b]], minlength=len(self.vocabulary)) * self.rarity
            others = np.unique(words[a:b][~hit[a:b]], return_counts=True)[1] * self.strange
            found = max(found, (float(self.weights[k] @ ours / np.sqrt((ours**2).sum() + (others**2).sum())), k))
        return found


def notices(files: DataFrame, templates: Mapping[str, Sequence[str]], least: float) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the best run of lines of each file, null below ``least``."""
    matcher = Matcher(templates)
    size = len(matcher.vocabulary)

    def count(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        for slab in slabs(batch["text"]):
            words, lines, _ = line_words(slab)
            at, hit = matcher.known(words)
            here = np.unique(lines[hit] * PLACES + at[hit]) % PLACES
            sums[:size] += np.bincount(here, minlength=size)
            sums[-1] += len(np.unique(lines))

    matcher.weigh(add_up(files.select("text"), PLACES, count))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[float, int]] = [(0.0, 0)] * len(batch)
            for slab in slabs(batch["text"]):
                words, lines, first = line_words(slab)
                bounds = np.searchsorted(lines, first)
                for text in matcher.candidates(*matcher.known(words), lines, first):
                    a, b = bounds[text], bounds[text + 1]
                    found[slab.first + text] = matcher.best(words[a:b], lines[a:b])
            good = [score >= least for score, _ in found]
            names = pa.array([matcher.names[k] if ok else None for (_, k), ok in zip(found, good, strict=True)], pa.string())
            scores = pa.array([score if ok else None for (score, _), ok in zip(found, good, strict=True)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch["path"], names, scores], ["path", "license", "similarity"])

    return files.select("path", "text").mapInArrow(match, "path string, license string, similarity double")


def file_licenses(files: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Licence of every file: ``path``, ``license``, ``similarity``, ``inherited_from``.

    ``files`` has ``path`` (steps parted by ``/``) and ``text``; ``templates``
    lists texts by licence. A file with a run of lines that reaches the similarity
    ``least`` has the licence of the most similar template. Others inherit
    from the licence file (such as LICENSE or COPYING.txt) in the nearest
    directory from their own upwards; ``inherited_from`` names it, "" being the
    top. If licence files of one directory disagree, the most similar counts,
    then the first by name. Files with neither have null. Null texts count as
    empty, a null path inherits nothing, and repeated rows come back as they came.
    """
    found = notices(files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text")), templates, least)
    # Short rows, written so that the texts are read once for the three uses below.
    found = staged(found, "notices")
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    found = found.withColumn("folder", folder)
    name = F.regexp_extract("path", r"[^/]*$", 0)
    sources = found.filter(name.rlike(LICENCE_FILE) & F.col("license").isNotNull())
    sources = sources.groupBy(F.col("folder").alias("above")).agg(F.min(F.struct(-F.col("similarity"), "license")).alias("best"))
    sources = sources.select("above", F.col("best.license").alias("theirs"))
    # One lookup for each directory, however many files it has.
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda k: F.concat_ws("/", F.slice(steps, F.lit(1), k)))
    folders = found.select("folder").filter("folder IS NOT NULL").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    nearest = folders.join(sources, "above").groupBy("folder").agg(F.max(F.struct(F.length("above").alias("depth"), "above", "theirs")).alias("near"))
    # Written as well: a join with a plain table lets Spark split a folder of very many files.
    found = found.join(staged(nearest, "inherited"), "folder", "left")
    own = F.col("license").isNotNull()
    return found.select("path", F.coalesce("license", "near.theirs").alias("license"), "similarity", F.when(~own, F.col("near.above")).alias("inherited_from"))
