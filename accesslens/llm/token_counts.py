"""How many tokens a byte-pair vocabulary makes of each text, without making the tokens.

A text is split into words by the vocabulary's pattern. Each word starts as one
symbol a byte. A heap gives the neighbours with the lowest merge rank, a linked
list closes the gap that a merge leaves, and every merge makes the word one
symbol shorter. The count is the number of bytes less the number of merges.
Frequent words are merged once in each task, and a word without any break, however
long, costs little more than its length.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

#: How byte-level vocabularies cut a text into words.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Counts of words up to this length are remembered, for twice so many words at most.
REMEMBERED_LETTERS, REMEMBERED_WORDS = 64, 250_000
#: Longer texts are read word by word rather than split in one go.
SPLIT_AT_ONCE = 1 << 20


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary file: printable ones for themselves, others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class WordCounts(dict):
    """Token counts of words, worked out when a word is first asked for."""

    def __init__(self, merges: dict[tuple[int, int], int]):
        self.merges = merges
        self.older: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        count = self.older.get(word)
        if count is None:
            count = self.merged_length(word.encode())
        if len(word) <= REMEMBERED_LETTERS:
            if len(self) >= REMEMBERED_WORDS:
                # Words that come again soon move back from there.
                self.older = dict(self)
                self.clear()
            self[word] = count
        return count

    def merged_length(self, data: bytes) -> int:
        """Symbols that are left of a word when no neighbours can merge any more.

        Symbols are bytes, or 256 plus the rank of the merge that made them.
        """
        rank_of, size = self.merges.get, len(data)
        symbols, after, before = list(data), list(range(1, size + 1)), list(range(-1, size - 1))
        # Rank and place in one number: the lowest rank comes first, then the leftmost place.
        heap = [rank * size + i for i, pair in enumerate(pairwise(data)) if (rank := rank_of(pair)) is not None]
        heapq.heapify(heap)
        left = size
        while heap:
            rank, i = divmod(heapq.heappop(heap), size)
            j = after[i]
            if j == size or rank_of((symbols[i], symbols[j])) != rank:
                continue  # one of the two has merged with another neighbour since
            symbols[i], symbols[j] = 256 + rank, -1
            left -= 1
            after[i] = k = after[j]
            if k < size:
                before[k] = i
                if (rank := rank_of((symbols[i], symbols[k]))) is not None:
                    heapq.heappush(heap, rank * size + i)
            if (h := before[i]) >= 0 and (rank := rank_of((symbols[h], symbols[i]))) is not None:
                heapq.heappush(heap, rank * size + h)
        return left


class TokenCounter:
    """Counts the tokens of one text after another."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        kind, split = model["model"], model["pre_tokenizer"] or {}
        if kind["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or model["normalizer"]:
            raise ValueError("the vocabulary is not a plain byte-level BPE")
        byte_of = byte_letters()
        symbol = {letter: byte for letter, byte in byte_of.items()}
        merges = {}
        for rank, pair in enumerate(kind["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merges.setdefault((symbol[left], symbol[right]), rank)
            symbol.setdefault(left + right, 256 + rank)
        self.counts = WordCounts(merges)
        self.words = regex.compile(WORD)
        special = sorted((x["content"] for x in model["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's own spelling counts as that one token."""
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            return len(parts) - 1 + sum(map(self.count_plain, parts))
        return self.count_plain(text)

    def count_plain(self, text: str) -> int:
        if len(text) <= SPLIT_AT_ONCE:
            return sum(map(self.counts.__getitem__, self.words.findall(text)))
        return sum(self.counts[found.group()] for found in self.words.finditer(text))


@lru_cache(maxsize=2)
def token_counter(vocabulary: str) -> TokenCounter:
    """One counter for all batches that a Python worker sees."""
    return TokenCounter(vocabulary)


def token_count(spark: SparkSession, path: str) -> Callable[[Column], Column]:
    """A function from a text column to its number of tokens.

    ``path`` names a byte-level BPE vocabulary in the JSON format of the
    tokenizers library; counts equal that library's without added start or end
    tokens. It is read once and sent along to the tasks, so they need no file.
    Null and empty texts have no tokens. Bytes that are no valid UTF-8 count as
    replacement characters.
    """
    vocabulary = spark.sparkContext.broadcast(spark.read.text(path, wholetext=True).first()[0])

    @F.arrow_udf("long")
    def count(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = token_counter(vocabulary.value)
        for some in texts:
            yield pa.array([counter.count(text.as_py()) for text in some], pa.int64())

    return lambda text: count(F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit(""))))
