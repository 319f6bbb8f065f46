"""Filter audit, token counts and hard negatives against brute force, on small rows made up for the tests."""

import collections
import itertools
import math
import os
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from accesslens.llm.filter_audit import COUNTERS, interactions, start_audit
from accesslens.llm.hard_negatives import hard_negatives, whole_vectors
from accesslens.llm.token_counts import token_count

WHITE = r"[^\x20\x09-\x0D]+"


def some_texts(rng):
    words = ["a", "Bb", "été", "漢字", "I", "don't", "x1", "#tag", " ", "50%", "LOUD"]
    prose = [rng.choice([" ", "  ", "\n", "\t"]).join(rng.choices(words, k=rng.choice([0, 1, 40, 130]))) for _ in range(40)]
    long = [" ".join(f"word{k}" for k in range(n)) for n in (99, 100, 101)]
    return [*prose, *long, "", None, " \u0085 ", "spam " * 120, "A" * 300, "\U0001f600‍́ é", "x" * 5000]


def filters_failed(text):
    words = re.findall(WHITE, text)
    fails = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": re.search("[#$%&*|]", text),
    }
    return "".join(k for k, v in fails.items() if v)


def test_filter_interactions_in_any_order_of_arrival(spark, scratch):
    rng = random.Random(6)
    texts = some_texts(rng)
    rows = [(k, rng.choice(texts), rng.choice(["en", "de", "", None]), 7) for k in rng.sample(range(1000), 300)]
    labels = [(k, rng.choice([0, 1, None]), rng.choice([0, 1])) for k in range(0, 1000, 3)]
    schema = "doc_id long, text string, lang string, part int"
    # Ids fall from file to file, so earlier holders of a text are retracted again and again.
    order = sorted(rows, key=lambda r: -r[0])
    label_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    def count(some):
        for part in some:
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/docs")
        docs = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/docs")
        start_audit(docs, label_table, f"{scratch}/counters", f"{scratch}/checkpoint", 5000).awaitTermination()

    count([order[:100], order[100:160]])
    count([order[160:]])  # a later run goes on from there

    first = {}
    for k, text, _, _ in rows:
        first[text or ""] = min(k, first.get(text or "", k))
    marks = {k: (q == 1, t == 1) for k, q, t in labels}
    want, shares = collections.defaultdict(lambda: [0] * 6), collections.Counter()
    for k, text, lang, _ in rows:
        failed = filters_failed(text or "") + "E" * (first[text or ""] < k)
        good, toxic = marks.get(k, (False, False))
        for order_ in map("".join, itertools.permutations("ABCDE")):
            gone = False
            for step, letter in enumerate(order_, 1):
                here = want[lang or "", order_, step]
                fails = letter in failed
                removed = fails and not gone
                for place, hit in enumerate([not gone and not fails, removed, fails and gone, failed == letter, removed and good, removed and toxic]):
                    here[place] += hit
                shares[lang or "", letter] += removed
                gone |= fails
    found = interactions(spark.read.schema(COUNTERS).parquet(f"{scratch}/counters")).collect()
    assert len(found) == len(want) == 120 * 5 * len({lang or "" for _, _, lang, _ in rows})
    for r in found:
        key = (r.part, r.filter_order, r.step)
        assert [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost] == want[key]
        assert r.shapley == shares[r.part, r.filter_order[r.step - 1]]


def test_no_documents_have_no_interactions(spark):
    assert interactions(spark.createDataFrame([], COUNTERS)).count() == 0


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(9)
    texts = [*some_texts(rng), "a<|endoftext|> <|endoftext|>b", "<|endoftext|", "".join(rng.choices("abcdefg", k=30_000)), "12 345,6\r\n\r\n  x"]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 1500), rng.randrange(0x2000, 0x3100)])) for _ in range(60)) for _ in range(50)]
    texts += ["long words and lines\n" * 60_000]
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(texts)), "n_tokens int, text string")
    found = rows.select("n_tokens", token_count(spark, path)(F.col("text")).alias("count")).collect()
    want = [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r["count"] for r in sorted(found, key=lambda r: r.n_tokens)] == want
    assert rows.limit(0).select(token_count(spark, path)(F.col("text"))).count() == 0


@pytest.mark.parametrize("size", [1, 10_000])
def test_hard_negatives(spark, size):
    rng = random.Random(5)
    centres = [[rng.gauss(0, size) for _ in range(8)] for _ in range(3)]
    rows = [(k, k % 4, [c + rng.gauss(0, size / 2) for c in centres[k % 3]]) for k in range(160)]
    rows += [(k, k % 2, [0.5 * size] * 8) for k in range(160, 190)]  # ties
    odd = [(300, None, [1.0] * 8), (301, 1, None), (302, 1, [1.0, None]), (303, 1, [float("nan")]), (304, 1, [float("inf")]), (305, 2, []), (306, 2, [3.0]), rows[0]]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>"))
    whole = {k: (label, [math.floor(256 * x) for x in v]) for k, label, v in [*rows, *odd[5:7]]}
    want = []
    for a, (label, vector) in whole.items():
        if a % 10 == 0:
            score = {k: sum(x * y for x, y in zip(vector, v, strict=False)) for k, (_, v) in whole.items() if k != a}
            near = sorted(score, key=lambda k: (-score[k], k))
            for p in [k for k in near if whole[k][0] == label][:5]:
                fit = [k for k in near if whole[k][0] != label and 80 * score[p] <= 100 * score[k] <= 100 * score[p]]
                want += [(a, p, n + 1, k, score[p], score[k]) for n, k in enumerate(fit[:5])]
    found = hard_negatives(vectors.filter("vec_id % 10 = 0"), vectors).collect()
    assert sorted(map(tuple, found)) == sorted(want) and want


def test_no_vectors_have_no_negatives(spark):
    none = whole_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<double>"))
    assert hard_negatives(none, none).count() == 0
    one = whole_vectors(spark.createDataFrame([(0, 1, [1.0])], "vec_id long, label int, embedding array<double>"))
    assert hard_negatives(one.limit(0), one).count() == 0 and hard_negatives(one, one).count() == 0
