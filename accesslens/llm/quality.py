"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document has a label. Each passage
is encoded, a gated attention layer learns how much each passage says about the
label, and the document's score comes from the weighted mean of its encodings.
One page of junk in a long text can thus decide, where a mean over the text
would drown it.

The encoder sees a passage's form (case, lengths, marks, repeats) and its wording:
how much more often each word stands in good than in bad documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.llm.staging import add_up, id_places, staged
from accesslens.llm.text import Slab, slabs, word_hashes

PASSAGE_WORDS = 48
MARKS = b".,;:!?|#%&*$\"'()/-=_<>{}[]@+"
FEATURES = 15 + len(MARKS)
HIDDEN, GATES = 16, 8
#: Words share this many places; place 0 counts documents.
PLACES = 1 << 15
FOLDS = 4

_KINDS = np.zeros((256, 5), np.float32)
_KINDS[65:91, 0] = 1
_KINDS[97:123, 1] = 1
_KINDS[48:58, 2] = 1
_KINDS[128:, 3] = 1
_KINDS[10, 4] = 1


def word_places(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(id_places(hashes.view(np.int64), PLACES), 1)


def word_odds(counts: np.ndarray) -> np.ndarray:
    """Log odds of a good document for each word place, from numbers of bad and good documents (``counts[..., 0 or 1, place]``)."""
    shares = (counts + 1) / (counts[..., :1] + 2)
    return np.log(shares[..., 1, :] / shares[..., 0, :]).astype(np.float32)


def passage_features(slab: Slab, odds: np.ndarray, fold: np.ndarray | int = 0) -> tuple[np.ndarray, np.ndarray]:
    """One row of features for each passage, and the bounds of each text's passages. A text without words has one empty passage.

    ``odds[fold]`` are the word odds to use, where ``fold`` may differ by text.
    """
    words, hashes = word_hashes(slab)
    counts = np.diff(words.bounds)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bounds = np.concatenate(([0], np.cumsum(passages)))
    text = np.repeat(np.arange(len(counts)), passages)
    first = words.bounds[text] + (np.arange(bounds[-1]) - bounds[text]) * PASSAGE_WORDS
    last = np.minimum(first + PASSAGE_WORDS, words.bounds[text + 1])
    size = np.maximum(last - first, 1).astype(np.float32)
    passage = np.repeat(np.arange(len(first)), last - first)

    def per_word(values: np.ndarray) -> np.ndarray:
        return np.bincount(passage, weights=values, minlength=len(first)) / size

    # Bytes belong to the passage of the word that they follow or start.
    begins = np.append(words.starts, len(slab.data))[first]
    begins[first == last] = slab.offsets[text][first == last]
    ends = np.where(np.arange(len(first)) + 1 == bounds[text + 1], slab.offsets[text + 1], np.append(begins[1:], len(slab.data)))
    n_bytes = np.maximum(ends - begins, 1)

    def per_byte(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[ends] - sums[begins]

    upper, lower, digits, other, lines = (per_byte(_KINDS[:, k][slab.data] > 0) for k in range(5))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    order = np.lexsort((hashes, passage))
    twin = np.zeros(len(hashes), bool)
    twin[order[1:]] = (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    length = (words.ends - words.starts).astype(np.float32)
    leaning = odds[np.broadcast_to(fold, len(counts))[text[passage]], word_places(hashes)]
    columns = [
        upper / np.maximum(upper + lower, 1), digits / n_bytes, other / n_bytes, lines / size, (upper + lower + other) / n_bytes,
        per_word(again), per_word(twin), per_word(length) / 10, per_word(length <= 3), per_word(length >= 12),
        np.log1p(size) / 4, np.ones(len(first)), per_word(leaning), per_word(leaning > 1), per_word(leaning < -1),
    ]
    marks = np.zeros((len(first), len(MARKS)), np.float32)
    if len(slab.data):
        table = np.full(256, -1, np.int64)
        table[np.frombuffer(MARKS, np.uint8)] = np.arange(len(MARKS))
        at = np.flatnonzero(table[slab.data] >= 0)
        where = np.searchsorted(begins, at, "right") - 1
        good = (where >= 0) & (at < ends[np.maximum(where, 0)])
        np.add.at(marks, (where[good], table[slab.data[at[good]]]), 1)
    return np.column_stack([*columns, np.minimum(marks / size[:, None], 3)]).astype(np.float32), bounds


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class AttentionModel:
    """Encoder, gated attention and output layer, fitted with Adam."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray, prior: float, odds: np.ndarray, seed: int = 7):
        rng = np.random.default_rng(seed)
        shapes = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, GATES), "U": (HIDDEN, GATES), "w": (GATES,), "c": (HIDDEN,)}
        self.p = {k: rng.normal(0, 0.3 if len(s) > 1 else 0.1, s) for k, s in shapes.items()} | {"d": np.array([prior])}
        self.mean, self.scale, self.odds = mean, scale, odds

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> tuple:
        p, bag = self.p, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        x = (x - self.mean) / self.scale
        h = np.tanh(x @ p["W"] + p["b"])
        t, g = np.tanh(h @ p["V"]), sigmoid(h @ p["U"])
        e = (t * g) @ p["w"]
        a = np.exp(e - np.maximum.reduceat(e, bounds[:-1])[bag])
        a /= np.add.reduceat(a, bounds[:-1])[bag]
        z = np.add.reduceat(a[:, None] * h, bounds[:-1])
        return x, bag, h, t, g, a, z, sigmoid(z @ p["c"] + p["d"])

    def gradients(self, x: np.ndarray, bounds: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        x, bag, h, t, g, a, z, s = self.forward(x, bounds)
        ds = (s - y) / len(y)
        dz = ds[:, None] * p["c"]
        da = (dz[bag] * h).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, bounds[:-1])[bag])
        dt, dg = de[:, None] * p["w"] * g * (1 - t**2), de[:, None] * p["w"] * t * g * (1 - g)
        dh = (a[:, None] * dz[bag] + dt @ p["V"].T + dg @ p["U"].T) * (1 - h**2)
        return {"W": x.T @ dh, "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ de, "c": z.T @ ds, "d": np.array([ds.sum()])}

    def fit(self, bags: list[np.ndarray], y: np.ndarray, epochs: int = 30, batch: int = 64, rate: float = 0.01) -> AttentionModel:
        rng, m, v, step = np.random.default_rng(11), {}, {}, 0
        for epoch in range(epochs):
            order = rng.permutation(len(bags))
            for first in range(0, len(order), batch):
                some, step = order[first : first + batch], step + 1
                bounds = np.concatenate(([0], np.cumsum([len(bags[i]) for i in some])))
                for k, d in self.gradients(np.concatenate([bags[i] for i in some]), bounds, y[some]).items():
                    d = d + 1e-4 * self.p[k]
                    m[k], v[k] = 0.9 * m.get(k, 0) + 0.1 * d, 0.99 * v.get(k, 0) + 0.01 * d * d
                    self.p[k] -= rate * (1 - epoch / epochs) * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-8)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 8000, passages: int = 200_000) -> AttentionModel:
    """Fit the model on at most ``sample`` labelled documents, each with all its passages.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0 or 1; null rows are ignored, and of contradicting rows the
    majority counts). The sample takes the documents with the smallest hash of
    their id, and ends with the one that brings it to ``passages`` passages.
    Without any labelled document every score is 1/2.
    """
    labels = labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg((F.avg("quality") >= 0.5).alias("good"))
    chosen = labels.withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(sample)
    # At most ``sample`` short rows.
    labelled = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    labelled = staged(labelled.select("doc_id", "place", F.pmod("place", F.lit(FOLDS)).cast("int").alias("fold"), "good", "text"), "labelled")

    def count(batch: pa.RecordBatch, sums: np.ndarray) -> None:
        kind = batch["fold"].to_numpy() * 2 + batch["good"].to_numpy(zero_copy_only=False)
        for slab in slabs(batch["text"]):
            words, hashes = word_hashes(slab)
            kinds = kind[slab.first : slab.first + len(slab.offsets) - 1]
            text = np.repeat(np.arange(len(kinds)), np.diff(words.bounds))
            text, place = np.divmod(np.unique(np.concatenate((text * PLACES + word_places(hashes), np.arange(len(kinds)) * PLACES))), PLACES)
            sums += np.bincount(kinds[text] * PLACES + place, minlength=len(sums))

    counts = add_up(labelled.select("fold", "good", "text"), FOLDS * 2 * PLACES, count).reshape(FOLDS, 2, PLACES)
    # A document's own words must not tell its label, so it gets the odds of the other folds.
    others = word_odds(counts.sum(axis=0) - counts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fold, bags = batch["fold"].to_numpy(), []
            for slab in slabs(batch["text"]):
                found, bounds = passage_features(slab, others, fold[slab.first : slab.first + len(slab.offsets) - 1])
                bags += [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["place"], batch["good"], pa.array(bags, pa.large_binary()).cast(pa.binary())], ["doc_id", "place", "good", "bag"])

    bags = staged(labelled.mapInArrow(features, "doc_id long, place long, good boolean, bag binary"), "passages")
    before = Window.orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = bags.groupBy("place", "doc_id").agg(F.sum(F.length("bag") / (4 * FEATURES)).alias("size"))
    within = sizes.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).filter(F.col("before") < passages)
    rows = bags.join(F.broadcast(within.select("doc_id")), "doc_id").select("doc_id", "good", "bag").toArrow()
    order = pc.sort_indices(rows["doc_id"])
    bags = [np.frombuffer(rows["bag"][int(i)].as_buffer(), np.float32).reshape(-1, FEATURES) for i in order.to_numpy()]
    odds = word_odds(counts.sum(axis=0))[None]
    if not bags:
        model = AttentionModel(np.zeros(FEATURES), np.ones(FEATURES), 0.0, odds)
        model.p["c"][:] = 0
        return model
    y = rows["good"].take(order).to_numpy().astype(np.float64)
    every, ends = np.concatenate(bags), np.cumsum([len(x) for x in bags])
    # The bags become parts of that one array, so the collected rows need no memory while the model is fitted.
    bags = np.split(every, ends[:-1])
    del rows
    share = np.clip(y.mean(), 0.01, 0.99)
    return AttentionModel(every.mean(0), every.std(0) + 1e-3, float(np.log(share / (1 - share))), odds).fit(bags, y)


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """The columns of ``docs`` as struct ``row``, and the ``score`` of its whole ``text``, 0 to 1.

    Null and empty texts count as one empty passage. Repeated rows get equal scores.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("text").cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.forward(*passage_features(slab, model.odds))[-1] for slab in slabs(batch["text"])]
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(np.concatenate([*found, np.zeros(0)]))], ["row", "score"])

    return rows.mapInArrow(score, rows.select("row", F.lit(0.0).alias("score")).schema)
