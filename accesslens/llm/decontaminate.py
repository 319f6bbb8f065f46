"""Benchmark questions in a corpus, also with other numbers, names and units.

Texts become templates: a number, name or unit turns into a placeholder of its
type. Windows of template tokens are joined by hash with those of the
benchmark, and along each alignment the names must map one to one, and a unit must
keep its counterpart. "Ann buys 3 pens; Ann pays 6 euros" thus matches "Bob buys
five pens; Bob pays 10 dollars", but not a text where Ann becomes two people.
Equal numbers need not mean the same thing, so only half of them must keep theirs.

German writes all nouns with a capital. There a capitalised word behind an article,
an adjective, a preposition or a number is a word like any other.

A capitalised word that opens a sentence may be a name or not, so every text is
read either way. A window with hardly any words besides its slots says nothing as
a template; it is matched with the values in its slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import may_hold, membership
from accesslens.llm.text import LOWER, Slab, Words, mix, prefix_hash, shingle_hashes, slabs, span_hash, split_words

#: Words that count as a unit when they follow a number.
UNITS = """
mm cm m km inch inches foot feet ft yard yards mile miles meter meters metre metres
mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
ml l liter liters litre litres gallon gallons cup cups
second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros percent degree degrees mph kmh
""".split()

#: Numbers written as words, in English, German, French and Spanish.
NUMBER_WORDS = """
one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen
twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
zwei drei vier fünf sechs sieben acht neun zehn elf zwölf zwanzig hundert tausend
deux trois quatre cinq sept huit neuf dix onze douze vingt cent mille
dos tres cuatro cinco seis siete ocho nueve diez once doce veinte cien mil
""".split()

#: Frequent words of German. A text in which they are a tenth of all words is read as German.
GERMAN = """
der die das den dem des ein eine einen einem einer eines und ist sind war hat haben wird nicht mit von vom für auf
im am zum zur bei nach aus wie viel viele welche welcher welches sich auch wenn dann sie er es
""".split()
#: Last letters of the German words that stand before a noun, such as articles and adjectives.
BEFORE_NOUNS = (b"e", b"en", b"em", b"er", b"es", b"as", b"in", b"im", b"am", b"um", b"om", b"ur", b"el", b"it", b"on", b"or", b"uf", b"us")

#: Words that are no names where they open a sentence.
OPENERS = """
a an the this that these those there here it he she they we you i his her their our your my its
what which who whom whose when where why how if then so and but or as at by for from in into of on to with
welche welcher welches wie wer wann warum der die das ein eine wenn dann und
is are was were do does did has have had can could would should after before during while each every all some no not
""".split()
#: A window with fewer words outside its slots is matched with the values in them.
LEAST_WORDS = 3

_BYTES = np.arange(256)
GAPS = ~((_BYTES >= 128) | np.isin(_BYTES, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)))
UPPER = np.array([chr(k).isupper() for k in range(0x800)])
STOPS = np.isin(_BYTES, np.frombuffer(b".!?:\n", np.uint8))
NUMBER, NAME, UNIT = (mix(np.array([k], np.uint64))[0] for k in (1, 2, 3))


@cache
def _fingerprints(*words: str) -> np.ndarray:
    data = np.frombuffer(" ".join(words).encode(), np.uint8)
    slab = Slab(0, data, np.array([0, len(data)]))
    found = split_words(slab)
    return np.sort(span_hash(prefix_hash(slab.data), found.starts, found.ends))


def capitals(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Words of Latin, Greek or Cyrillic letters with a capital first letter and no capital behind it."""
    data = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.int64)

    def upper(at: np.ndarray) -> np.ndarray:
        wide = (data[at] >= 0xC2) & (data[at] < 0xE0)
        code = np.where(wide, (data[at] & 31) << 6 | data[at + 1] & 63, data[at])
        return UPPER[code] & (wide | (data[at] < 128))

    second = starts + np.where(data[starts] < 128, 1, 2)
    return upper(starts) & ~((second < ends) & upper(second))


def german_nouns(data: np.ndarray, words: Words, values: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Words that would be nouns with a capital: those of German texts behind an article, an adjective, a preposition or a number."""
    common = np.concatenate(([0], np.cumsum(np.isin(values, _fingerprints(*GERMAN)))))
    counts = np.diff(words.bounds)
    ours = common[words.bounds[1:]] - common[words.bounds[:-1]]
    german = np.repeat((ours >= 2) & (10 * ours >= counts), counts)
    leads = number.copy()
    for ending in BEFORE_NOUNS:
        fits = words.ends - words.starts >= len(ending)
        for k, letter in enumerate(reversed(ending)):
            fits &= data[words.ends - 1 - np.minimum(k, words.ends - words.starts - 1)] == letter
        leads |= fits
    leads &= ~capitals(data, words.starts, words.ends) | np.isin(values, _fingerprints(*GERMAN))
    return german & np.concatenate(([False], leads[:-1]))


class Template(NamedTuple):
    """One reading of a slab; ``bounds[i]:bounds[i + 1]`` are the tokens of text ``i``.

    ``slots`` is 0 for words, even for numbers and odd for others: 1 modulo 4 for names, 3 for units.
    ``places`` numbers the tokens alike in all readings.
    """

    tokens: np.ndarray
    values: np.ndarray
    slots: np.ndarray
    places: np.ndarray
    bounds: np.ndarray


def templates(slab: Slab) -> Iterator[Template]:
    """The texts with sentence openers read as names, alone or with the name behind them, and as words."""
    words = split_words(slab, GAPS)
    starts, ends, data = words.starts, words.ends, slab.data
    n = len(starts)
    if not n:
        return
    opens = np.zeros(n + 1, bool)
    opens[words.bounds] = True
    opens = opens[:-1]
    before = np.concatenate(([0], ends[:-1]))
    stops = np.concatenate(([0], np.cumsum(STOPS[data])))
    fresh = opens | (stops[starts] > stops[before])
    sums = prefix_hash(LOWER[data])
    plain = span_hash(sums, starts, ends)
    digits = (data[starts] >= 48) & (data[starts] <= 57)
    spelled = np.isin(plain, _fingerprints(*NUMBER_WORDS))
    number = digits | spelled
    capital = capitals(data, starts, ends) & ~number & ~german_nouns(data, words, plain, number)
    doubtful = np.flatnonzero(capital & fresh)
    capital[doubtful] = ~np.isin(plain[doubtful], _fingerprints(*OPENERS))
    gap = data[np.maximum(starts - 1, 0)]
    near = ~opens & (starts - before == 1)
    places = None
    for name, alone in ((capital, opens & False), (capital, fresh), (capital & ~fresh, fresh)):
        # "1,250.5" and "twenty-five" are one number and "New York" one name.
        joined = np.zeros(n, bool)
        joined[1:] = near[1:] & ((digits[1:] & digits[:-1] & ((gap[1:] == 44) | (gap[1:] == 46))) | (name[1:] & name[:-1] & ~alone[:-1] & (gap[1:] == 32)))
        joined[1:] |= near[1:] & spelled[1:] & spelled[:-1] & ((gap[1:] == 32) | (gap[1:] == 45))
        if places is None:
            places = np.cumsum(~joined) - 1
        first = np.flatnonzero(~joined)
        last = np.append(first[1:], n) - 1
        values = span_hash(sums, starts[first], ends[last])
        numbers, names = number[first], name[first]
        unit = np.isin(values, _fingerprints(*UNITS))
        unit[1:] &= numbers[:-1] & ~opens[first][1:]
        unit[:1] = False
        tokens = np.select([numbers, names, unit], [NUMBER, NAME, UNIT], values)
        kept = values & ~np.uint64(3)
        slots = np.select([numbers, names, unit], [kept | np.uint64(2), kept | np.uint64(1), kept | np.uint64(3)], np.uint64(0))
        yield Template(tokens, values, slots, places[first], np.searchsorted(first, words.bounds))


def _inside(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The indexes inside all spans, one span after another, and the bounds of each span among them."""
    bounds = np.concatenate(([0], np.cumsum(end - begin)))
    return np.repeat(begin - bounds[:-1], end - begin) + np.arange(bounds[-1]), bounds


def template_windows(texts: DataFrame, widths: Sequence[int], flags: np.ndarray | None = None) -> DataFrame:
    """All windows of ``widths`` tokens that ``flags`` may hold: ``id``, ``at``, ``window``, ``slots`` and ``free``.

    ``free`` windows also match with other values, whichever names open the sentences.
    """

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slab in slabs(batch.column(1)):
                for k, found in enumerate(templates(slab)):
                    for width in widths:
                        yield cut(batch.column(0), slab.first, found, width, k == 0)

    def cut(ids: pa.Array, first: int, found: Template, width: int, openers_are_names: bool) -> pa.RecordBatch:
        hashes, runs = shingle_hashes(found.tokens, found.bounds, width)
        counts = np.diff(runs)
        text = np.repeat(np.arange(len(counts)), counts)
        begin = found.bounds[text] + np.arange(len(hashes)) - runs[text]
        end = np.minimum(begin + width, found.bounds[text + 1])
        words = np.concatenate(([0], np.cumsum(found.slots == 0)))
        free = words[end] - words[begin] >= LEAST_WORDS
        inner, bounds = _inside(begin[~free], end[~free])
        hashes[~free] = shingle_hashes(found.values[inner], bounds, width)[0]
        keep = np.arange(len(hashes)) if flags is None else np.flatnonzero(may_hold(flags, hashes.view(np.int64)))
        inner, bounds = _inside(begin[keep], end[keep])
        at = found.places[begin[keep]] - found.places[found.bounds[text[keep]]]
        columns = [
            ids.take(pa.array(first + text[keep])),
            pa.array(at),
            pa.array(hashes[keep].view(np.int64)),
            pa.ListArray.from_arrays(bounds.astype(np.int32), found.slots[inner].view(np.int64)),
            pa.array(free[keep] & openers_are_names),
        ]
        return pa.RecordBatch.from_arrays(columns, ["id", "at", "window", "slots", "free"])

    return texts.mapInArrow(windows, "id long, at long, window long, slots array<long>, free boolean")


def consistent(slots: list[tuple[int, int, int]]) -> bool:
    """Whether the slots ``(place, item's value, text's value)`` of an alignment fit one mapping.

    At least 3/4 of the names and as many of the units must fit, and half of the
    numbers. Names map one to one, while two units or two numbers may become the
    same. Where the readings of a text differ, the item's own value counts.
    """
    kept = {place for place, ours, theirs in slots if ours == theirs}
    slots = [x for x in slots if x[1] == x[2] or x[0] not in kept]
    for kind, sides, least in ((1, (0, 1), 0.75), (3, (0,), 0.75), (2, (0,), 0.5)):
        pairs = Counter((ours, theirs) for _, ours, theirs in slots if ours % 4 == kind)
        for side in sides:
            most: dict[int, int] = {}
            for pair, n in pairs.items():
                most[pair[side]] = max(n, most.get(pair[side], 0))
            if sum(most.values()) < least * pairs.total():
                return False
    return True


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    width: int = 8,
    min_share: float = 0.5,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, as is or with other parameters.

    ``benchmark`` has ``item_id`` and ``text``. Returns ``id``, ``item_id``,
    ``share`` (of the item's windows found along consistent alignments, at least
    ``min_share``) and ``verbatim`` (all of these also stand there with the item's
    own values). Windows that only match with their own values do not lower the
    share of a text with other ones.

    Windows have ``width`` template tokens; an item with fewer tokens is one
    window and is found wherever it stands in a text, even if it is a single
    word. Null and empty texts on either side match nothing. Repeated rows give one
    pair, and rows with null ids are reported under null.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    asked = template_windows(items, [width]).toDF("item_id", "item_at", "window", "item_slots", "free")
    sizes = asked.groupBy("item_id").agg(F.countDistinct("item_at").alias("windows"), F.collect_set(F.when(F.col("free"), F.col("item_at"))).alias("free"))
    asked = asked.drop("free").dropDuplicates(["item_id", "item_at", "window"])
    widths = sorted(r[0] for r in asked.select(F.size("item_slots")).distinct().collect())
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = template_windows(texts, widths, membership(asked.select("window"))).drop("free").join(asked, "window")

    slots = F.transform(F.arrays_zip("item_slots", "slots"), lambda x, k: F.struct((F.col("item_at") + k).alias("place"), x["item_slots"].alias("ours"), x["slots"].alias("theirs")))
    checked = F.filter(slots, lambda x: x["ours"] != 0)
    own = F.when(F.col("item_slots") == F.col("slots"), F.col("item_at"))
    found = found.groupBy("id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
    found = found.agg(F.collect_set("item_at").alias("held"), F.collect_set(own).alias("own"), F.array_distinct(F.flatten(F.collect_set(checked))).alias("checked"))
    # Windows with the item's own values need no mapping.
    held = F.when(F.udf(lambda slots: consistent(slots), "boolean")("checked"), F.col("held")).otherwise(F.col("own"))
    found = found.withColumn("held", held).groupBy("id", "item_id")
    found = found.agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("held", "own")]).join(sizes, "item_id")
    share = F.greatest(F.size("held") / F.col("windows"), F.try_divide(F.size(F.array_intersect("held", "free")), F.size("free")))
    verbatim = F.size("own") == F.size("held")
    return found.select("id", "item_id", share.alias("share"), verbatim.alias("verbatim")).filter(F.col("share") >= min_share)
