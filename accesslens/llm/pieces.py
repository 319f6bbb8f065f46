"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

Pieces never reach past a word, so a text's lattice falls apart into one small
lattice for each word with the blanks before it. A forward pass over all
distinct words of a slab at once gives the best score up to every position. For
the few words of a text whose second choice costs least, these scores are exact
heuristics of a backward A* search, which returns further segmentations in
order. Combined, they are the best segmentations of the whole text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.text import Slab, prefix_hash, slabs, span_hash

SLAB_BYTES = 1 << 20
#: A task forgets the words it has segmented when they take more memory than this.
MEMO_BYTES = 32 << 20
#: About what the further segmentations of a word take.
OTHERS_BYTES = 2_000
#: Pieces that are spelled in one go.
PIECES_AT_ONCE = 500_000
BLANK = "▁"


class Pieces(NamedTuple):
    """A vocabulary: the bytes and log score of each id, and the ids by the fingerprint of their bytes."""

    texts: list[bytes]
    scores: np.ndarray
    hashes: dict[int, tuple[np.ndarray, np.ndarray]]
    bytes_: np.ndarray


def load_pieces(path: str) -> Pieces:
    """Read a model file with byte fallback.

    Models of the unigram kind hold log probabilities. Those of the merge kind
    hold ranks by frequency, which Zipf's law turns into log probabilities. Byte
    pieces score below all others, so they only spell out what no piece covers.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(size)], np.float64)
    if (scores == np.round(scores)).all():
        scores = -np.log(10 - scores)
    texts, by_length, bytes_ = [], {}, np.full(256, -1, np.int64)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            bytes_[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            text = piece.replace(BLANK, " ").encode()
            if b" " in text.lstrip(b" "):
                raise ValueError(f"piece {piece!r} spans two words")
            texts.append(text)
            by_length.setdefault(len(text), []).append(i)
    if (bytes_ < 0).any():
        raise ValueError("the vocabulary has no piece for some byte")
    scores[bytes_] = scores.min() - 10
    hashes = {}
    for length, ids in sorted(by_length.items()):
        data = np.frombuffer(b"".join(texts[i] for i in ids), np.uint8)
        at = np.arange(len(ids)) * length
        found = span_hash(prefix_hash(data), at, at + length)
        order = np.argsort(found)
        hashes[length] = found[order], np.array(ids)[order]
    return Pieces(texts, scores, hashes, bytes_)


class Lattice(NamedTuple):
    """Lattices of several words, laid end to end; word ``i`` has the nodes ``nodes[i]`` to ``nodes[i + 1] - 1``.

    The edges into a node are those at ``first_in[node]:first_in[node + 1]`` of ``by_end``.
    """

    nodes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    forward: np.ndarray
    back: np.ndarray
    gap: np.ndarray
    by_end: np.ndarray
    first_in: np.ndarray


def build_lattice(pieces: Pieces, slab: Slab, starts: np.ndarray, ends: np.ndarray) -> Lattice:
    """All pieces of each word, the best score up to each node, and what each word's second choice costs."""
    sizes = ends - starts
    nodes = np.concatenate(([0], np.cumsum(sizes + 1)))
    word = np.repeat(np.arange(len(sizes)), sizes)
    inner = np.arange(len(word)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    at, node, left = starts[word] + inner, nodes[word] + inner, (sizes[word] - inner)
    sums = prefix_hash(slab.data)
    edges = []
    heads = slab.data[at]
    character = 1 + (heads >= 0xC0).astype(np.int64) + (heads >= 0xE0) + (heads >= 0xF0)
    spelled = np.ones(len(node), bool)
    for length, (hashes, ids) in pieces.hashes.items():
        fits = np.flatnonzero(left >= length)
        if not len(fits):
            break
        wanted = span_hash(sums, at[fits], at[fits] + length)
        place = np.minimum(np.searchsorted(hashes, wanted), len(hashes) - 1)
        hit = hashes[place] == wanted
        fits = fits[hit]
        edges.append((node[fits], np.full(len(fits), length), ids[place[hit]]))
        for k in range(length if length <= 4 else 0):
            spelled[fits[character[fits] == length] + k] = False
    # Byte pieces spell out the characters that have no piece of their own.
    edges.append((node[spelled], np.ones(spelled.sum(), np.int64), pieces.bytes_[heads[spelled]]))
    start, length, piece = (np.concatenate(x) for x in zip(*edges, strict=True))
    end, score = start + length, pieces.scores[piece]

    offset = np.arange(nodes[-1]) - np.repeat(nodes[:-1], sizes + 1)

    def best_scores(origin: np.ndarray, target: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best sums from one side; ``steps`` says when each target's score is due."""
        # Stable, so that of equally good segmentations every lattice picks the same one.
        order = np.argsort(steps[target] * nodes[-1] + target, kind="stable")
        due = np.concatenate(([0], np.cumsum(np.bincount(steps[target], minlength=sizes.max(initial=0) + 1))))[1:]
        best, via = np.zeros(nodes[-1]), np.full(nodes[-1], -1)
        for a, b in zip(due[:-1], due[1:], strict=True):
            some = order[a:b]
            if len(some):
                sums_ = best[origin[some]] + score[some]
                first = np.flatnonzero(np.concatenate(([True], target[some][1:] != target[some][:-1])))
                top = np.maximum.reduceat(sums_, first)
                best[target[some[first]]] = top
                hits = np.flatnonzero(sums_ == np.repeat(top, np.diff(np.append(first, len(some)))))[::-1]
                via[target[some[hits]]] = some[hits]
        return best, via

    forward, back = best_scores(start, end, offset)
    backward, _ = best_scores(end, start, np.repeat(sizes, sizes + 1) - offset)
    used = np.zeros(len(start), bool)
    now = nodes[1:] - 1
    now = now[now > nodes[:-1]]
    while len(now):
        used[back[now]] = True
        now = start[back[now]]
        now = now[offset[now] > 0]
    owner = np.repeat(np.arange(len(sizes)), sizes + 1)[start]
    through = np.where(used, -np.inf, forward[start] + score + backward[end])
    second = np.full(len(sizes), -np.inf)
    np.maximum.at(second, owner, through)
    first_in = np.concatenate(([0], np.cumsum(np.bincount(end, minlength=nodes[-1]))))
    return Lattice(nodes, start, end, piece, forward, back, forward[nodes[1:] - 1] - second, np.argsort(end, kind="stable"), first_in)


def best_pieces(lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
    """The ids of each word's best segmentation, end to end, and their bounds."""
    found, now, word = [], lattice.nodes[1:] - 1, np.arange(len(lattice.nodes) - 1)
    while True:
        going = now > lattice.nodes[word]
        now, word = now[going], word[going]
        if not len(now):
            break
        edge = lattice.back[now]
        found.append((word, lattice.start[edge], lattice.piece[edge]))
        now = lattice.start[edge]
    word, start, piece = (np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3
    order = np.argsort(start)
    return piece[order], np.searchsorted(word[order], np.arange(len(lattice.nodes)))


def next_best(pieces: Pieces, lattice: Lattice, word: int, n: int) -> list[tuple[float, list[int]]]:
    """The ``n`` best segmentations of one word by A* from its end, with what each costs against the best."""
    first, last = int(lattice.nodes[word]), int(lattice.nodes[word + 1]) - 1
    total, found, heap, count = lattice.forward[last], [], [(0.0, 0, last, 0.0, None)], 0
    while heap and len(found) < n:
        cost, _, node, done, path = heapq.heappop(heap)
        if node == first:
            ids = []
            while path:
                ids.append(path[0])
                path = path[1]
            found.append((cost, ids))
            continue
        for edge in lattice.by_end[lattice.first_in[node] : lattice.first_in[node + 1]].tolist():
            piece, start = int(lattice.piece[edge]), int(lattice.start[edge])
            score, count = done + pieces.scores[piece], count + 1
            heapq.heappush(heap, (float(total - lattice.forward[start] - score), count, start, score, (piece, path)))
    return found


class Memo:
    """Best segmentations of the words that a task has met, in arrays sorted by fingerprint."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.begin, self.count = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.score, self.gap = np.zeros(0), np.zeros(0)
        self.others: dict[int, list] = {}

    def learn(self, slab: Slab, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Segment those words that are new."""
        arrays = (self.keys, self.ids, self.begin, self.count, self.score, self.gap)
        if sum(x.nbytes for x in arrays) + len(self.others) * OTHERS_BYTES > MEMO_BYTES:
            self.clear()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        lattice = build_lattice(self.pieces, slab, starts[new], ends[new])
        ids, own = best_pieces(lattice)
        merged = np.concatenate((self.keys, keys[new]))
        order = np.argsort(merged)
        self.keys = merged[order]
        self.begin = np.concatenate((self.begin, own[:-1] + len(self.ids)))[order]
        self.count = np.concatenate((self.count, np.diff(own)))[order]
        self.score = np.concatenate((self.score, lattice.forward[lattice.nodes[1:] - 1]))[order]
        self.gap = np.concatenate((self.gap, lattice.gap))[order]
        self.ids = np.concatenate((self.ids, ids))

    def learn_others(self, slab: Slab, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, n: int) -> None:
        """Search for further segmentations of the given words."""
        new = np.array([k for k, key in enumerate(keys.tolist()) if key not in self.others], np.int64)
        if len(new):
            lattice = build_lattice(self.pieces, slab, starts[new], ends[new])
            ids, own = best_pieces(lattice)
            for i, k in enumerate(new):
                # Of equally good segmentations the search may find another one first.
                best = ids[own[i] : own[i + 1]].tolist()
                found = [x for x in next_best(self.pieces, lattice, i, n) if x[1] != best]
                self.others[int(keys[k])] = found[: n - 1]


def split_units(slab: Slab) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with the blanks before them: starts, ends, and the bounds of each text's."""
    blank = slab.data == 32
    opens = np.zeros(len(slab.data) + 1, bool)
    opens[slab.offsets] = True
    opens[1:-1] |= blank[1:] & ~blank[:-1]
    starts = np.flatnonzero(opens[:-1])
    return starts, np.append(starts[1:], len(slab.data))[: len(starts)], np.searchsorted(starts, slab.offsets)


def encode(docs: DataFrame, pieces: Pieces, text_column: str = "text", n_best: int = 3) -> DataFrame:
    """Segment every whole text.

    Returns the other columns of ``docs`` as struct ``row`` (so that no name can
    clash), ``pieces`` (ids of the best segmentation), ``score`` (its log score)
    and ``others``: the next best of the whole text, ``n_best`` in all if there
    are so many. Each has its ``cost`` against the best and its ``changes``:
    from piece ``at`` on, ``drop`` pieces give way to ``pieces``.

    As is usual for such vocabularies, a blank is put before the text; ``decode``
    takes it off again. Null counts as the empty text.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_column], F.lit(0).alias("_"))
    texts = docs.select(rest.alias("row"), F.concat(F.lit(" "), F.coalesce(F.col(text_column).cast("string"), F.lit(""))).alias("text"))
    change = pa.struct([("at", pa.int32()), ("drop", pa.int32()), ("pieces", pa.list_(pa.int32()))])
    other = pa.list_(pa.struct([("cost", pa.float64()), ("changes", pa.list_(change))]))

    def combine(near: list[int], others: dict, keys: dict, begins: np.ndarray, base: int, counts: np.ndarray) -> list[dict]:
        sums = [(0.0, [])]
        for k in near:
            choices = [(cost, {"at": int(begins[k] - base), "drop": int(counts[k]), "pieces": ids}) for cost, ids in others[keys[k]]]
            more = [(total + cost, [*changes, own]) for total, changes in sums for cost, own in choices]
            sums = sorted(sums + more, key=lambda x: x[0])[:n_best]
        return [{"cost": cost, "changes": changes} for cost, changes in sums[1:]]

    def segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = Memo(pieces)
        for batch in batches:
            for slab in slabs(batch["text"], SLAB_BYTES):
                starts, ends, bounds = split_units(slab)
                words = span_hash(prefix_hash(slab.data), starts, ends)
                keys, first, which = np.unique(words, return_index=True, return_inverse=True)
                memo.learn(slab, keys, starts[first], ends[first])
                which = np.searchsorted(memo.keys, keys)[which]
                counts, gaps = memo.count[which], memo.gap[which]
                total = np.concatenate(([0], np.cumsum(counts)))
                flat = memo.ids[np.repeat(memo.begin[which] - total[:-1], counts) + np.arange(total[-1])].astype(np.int32)
                scores = np.concatenate(([0], np.cumsum(memo.score[which])))

                # The words whose second choice costs least are all that the next best texts can differ in.
                near = []
                for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = gaps[a:b]
                    some = np.argpartition(own, n_best - 1)[: n_best - 1] if b - a > n_best else np.argsort(own)[: n_best - 1]
                    near.append(a + some[np.isfinite(own[some])])
                asked = np.unique(np.concatenate(near))
                keys, at = np.unique(words[asked], return_index=True)
                memo.learn_others(slab, keys, starts[asked[at]], ends[asked[at]], n_best)
                names = dict(zip(asked.tolist(), words[asked].tolist(), strict=True))
                others = [combine(k.tolist(), memo.others, names, total, total[a], counts) for a, k in zip(bounds[:-1], near, strict=True)]
                columns = [
                    batch["row"].slice(slab.first, len(others)),
                    pa.ListArray.from_arrays(total[bounds].astype(np.int32), flat),
                    pa.array(scores[bounds[1:]] - scores[bounds[:-1]]),
                    pa.array(others, other),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["row", "pieces", "score", "others"])

    kind = texts.schema["row"].dataType.simpleString()
    schema = f"row {kind}, pieces array<int>, score double, others array<struct<cost: double, changes: array<struct<at: int, drop: int, pieces: array<int>>>>>"
    return texts.mapInArrow(segment, schema)


def decode(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """Add ``text``, spelled by the ids in column ``pieces``, to the columns of ``encoded``; null stays null."""
    size = np.array([len(x) for x in pieces.texts])
    begin = np.cumsum(size) - size
    letters = np.frombuffer(b"".join(pieces.texts), np.uint8)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.cumsum(batch["pieces"].value_lengths().fill_null(0).to_numpy())
            first = 0
            while first < len(batch):
                # Some rows at a time, since every byte takes several numbers on the way.
                before = total[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(total, before + PIECES_AT_ONCE, "right")))
                some = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*some.columns, pa.array(spelled(some["pieces"]), pa.string())], [*batch.schema.names, "text"])
                first = last

    def spelled(column: pa.Array) -> list[str | None]:
        ids, counts = column.flatten().to_numpy(), column.value_lengths().fill_null(0).to_numpy()
        ends = np.concatenate(([0], np.cumsum(size[ids])))
        data = letters[np.repeat(begin[ids] - ends[:-1], size[ids]) + np.arange(ends[-1])]
        bounds = ends[np.concatenate(([0], np.cumsum(counts)))]
        return [None if not ok else data[a + 1 : b].tobytes().decode("utf-8", "replace") for ok, a, b in zip(column.is_valid().to_pylist(), bounds[:-1], bounds[1:], strict=True)]

    return encoded.mapInArrow(spell, encoded.withColumn("text", F.lit(None).cast("string")).schema)
