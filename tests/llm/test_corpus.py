"""Corpus operators against brute force, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from accesslens.llm import license_texts as lt
from accesslens.llm.decontaminate import contaminated
from accesslens.llm.impact_search import top_matches, whole_vectors
from accesslens.llm.jaccard_join import jaccard_components
from accesslens.llm.language import identify, learn_languages
from accesslens.llm.licenses import file_licenses
from accesslens.llm.ngram_model import learn_grams, score_texts
from accesslens.llm.pieces import decode, encode, load_pieces
from accesslens.llm.quality import learn_quality, quality_scores
from accesslens.llm.repeats import without_repeats
from accesslens.llm.url_rules import url_verdicts

LOWER = str.maketrans({chr(65 + k): chr(97 + k) for k in range(26)})
SCHEMA = "doc_id long, text string, id string, row int, n int"


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))


@pytest.fixture(scope="module")
def texts():
    """Random prose with copies, near copies, a shared passage, repeats, and null, empty and odd texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = prose(60), [rng.choice(words) for _ in range(120)]
    out = [prose(rng.randint(1, 150)) for _ in range(25)]
    out += [f"{prose(15)} {passage} {prose(15)}" for _ in range(8)]
    for _ in range(12):
        near = list(base)
        for k in rng.sample(range(120), rng.randint(0, 5)):
            near[k] = "Changed"
        out.append(" ".join(near))
    return [*out, out[3], out[3].upper(), "spam " * 90, "", None, " \n\t", "漢字" * 200, "x" * 99, "x" * 99, "A b c"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    return spark.createDataFrame([(k, t, "a", k, 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def test_jaccard_components(docs, texts):
    sets = []
    for text in texts:
        w = split(text)
        sets.append({tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    got = {r["id"]: (r.n_shingles, r.component_id) for r in jaccard_components(docs).collect()}
    assert got == {k: (len(sets[k]), part[k]) for k in range(len(texts))}


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeats(docs, texts, crowd):
    seen, want = set(), {}
    for k, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for a in range(len(data) - 99):
            if data[a : a + 100] in seen:
                gone[a : a + 100] = b"\1" * 100
            seen.add(data[a : a + 100])
        kept = bytes(x for x, g in zip(data, gone, strict=True) if not g)
        want[k] = (len(data), sum(gone), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest())
    got = without_repeats(docs, crowd=crowd).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in got} == want


def test_language_model(docs, texts):
    tokens = [[*split(t), 0] for t in texts]
    train = [x for k, x in enumerate(tokens) if k % 3]
    counts = collections.Counter(w for x in train for w in x)
    pairs = collections.Counter(p for x in train for p in zip([0, *x[:-1]], x, strict=True))
    held = collections.Counter()
    for (before, _), c in pairs.items():
        held[before] += c - 0.75
    total = sum(counts.values())
    alone = lambda w: (counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))

    def after(before, w):
        rest = 1 - held[before] / counts[before] if counts[before] else 1
        own = (pairs[before, w] - 0.75) / counts[before] if pairs[before, w] else 0
        return own + rest * alone(w)

    for r in score_texts(docs, learn_grams(docs.filter("doc_id % 3 <> 0"))).collect():
        x = tokens[r["id"]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(x), sum(counts[w] > 0 for w in x), total)
        assert r.base_score == pytest.approx(sum(math.log10(alone(w)) for w in x))
        want = sum(math.log10(after(b, w)) for b, w in zip([0, *x[:-1]], x, strict=True))
        assert r.score == pytest.approx(want, abs=2e-4 * len(x))


def test_search(spark):
    rng = random.Random(3)
    rows = [(k, [rng.uniform(-1, 1) for _ in range(9)]) for k in range(120)] + [(k, [0.5] * 9) for k in range(120, 160)]
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 9), (203, [float("inf")] * 9), (204, []), (None, [1.0] * 9), rows[0]]
    vectors = whole_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    whole = {k: [math.floor(64 * v) for v in x] for k, x in [*rows, (204, [])]}
    want = set()
    for q in (k for k in whole if k % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], x, strict=False)), k) for k, x in whole.items() if k != q)
        want |= {(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:20])}
    assert {tuple(r) for r in top_matches(vectors.filter("id % 20 = 0"), vectors).collect()} == want


def test_pieces_spell_the_text_again(docs, texts):
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in decode(encode(docs, pieces), pieces).collect():
        assert r.text == (texts[r.row.doc_id] or "")
        costs = [0.0, *(o.cost for o in r.others)]
        assert costs == sorted(costs)
        for other in r.others:
            ids = list(r.pieces)
            for change in sorted(other.changes, key=lambda c: -c["at"]):
                ids[change["at"] : change["at"] + change["drop"]] = change["pieces"]
            assert b"".join(pieces.texts[i] for i in ids).decode() == " " + r.text and ids != r.pieces
            assert sum(pieces.scores[i] for i in ids) == pytest.approx(r.score - other.cost)


def test_benchmark_items_with_other_parameters(spark):
    item = "On Monday the clerk Ann Lee sold 3 boxes for 12 euros and later Ann Lee gave 3 coins back to the buyer."
    same = "Well. On Monday the clerk Bob Ray sold 1,500 boxes for 7 dollars and later Bob Ray gave 1,500 coins back to the buyer. Bye"
    mixed = "Well. On Monday the clerk Bob sold 5 boxes for 7 dollars and later Tim gave 9 coins back to the buyer. Bye"
    rows = [(1, item), (2, same), (3, mixed), (4, None), (5, ""), (6, "nothing of the kind is in this text at all"), (1, item)]
    found = contaminated(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert {(r["id"], r.item_id, r.verbatim) for r in found.collect()} == {(1, 9, True), (2, 9, False)}


@pytest.mark.parametrize(
    ("item", "text", "verbatim"),
    [
        ("Ann buys 3 pens; Ann pays 6 euros", "Bob buys 5 pens; Bob pays 10 euros", False),
        ("Ann has 3 red pens. Tom has 5 old cups. Eve has 9 new hats.", "So: Bob has 4 red pens. Kim has 4 old cups. Joe has 7 new hats. Bye.", False),
        ("Ann Lee has 3 red pens and buys 3 more pens in town.", "Then Bob has 4 red pens and buys 6 more pens in town.", False),
        ("What is the capital of France?", "They asked him: what is the capital of France? He did not know.", True),
        ("What is the capital of France?", "They asked him what is the capital of Spain and left.", False),
        ("Ann 3 4 5 Bob 6 7 8 Tim 9 10 11", "The table says Ann 3 4 5 Bob 6 7 8 Tim 9 10 11 and ends.", True),
        ("What is the capital of France?", "They say that Paris is the capital of France.", None),
        ("Welche Farbe hat der Himmel an einem klaren Morgen im Mai?", "Welche Form hat der Mond an einem klaren Abend im Herbst?", None),
        ("Welche Farbe hat der Himmel an einem klaren Morgen im Mai?", "Er fragt: Welche Farbe hat der Himmel an einem klaren Morgen im Mai? Ja.", True),
        ("Am Montag kauft Anna 3 neue Stifte und dann gibt Anna 2 davon zurück.", "Am Montag kauft Peter 5 neue Stifte und dann gibt Peter 4 davon zurück.", False),
        ("В понедельник мальчик Иван купил 3 яблока и потом Иван съел 2 яблока дома.", "В понедельник мальчик Пётр купил 7 яблока и потом Пётр съел 5 яблока дома.", False),
        ("Ann has 3 red pens and buys 12 more pens in town.", "Then Bob has three red pens and buys twenty-five more pens in town.", False),
        ("The way takes 5 minutes by car and 9 minutes by bus or 20 minutes on foot.", "The way takes 6 hours by car and 8 days by bus or 30 weeks on foot.", None),
        ("The way takes 5 minutes by car and 9 minutes by bus or 20 minutes on foot.", "The way takes 6 hours by car and 8 hours by bus or 30 hours on foot.", False),
        ("Ann 3 4 5 Bob 6 7 8 Tim 9 10 11", "The table says Ann 4 4 6 Bob 7 7 9 Tim 1 20 12 and ends.", None),
    ],
)
def test_short_items_openers_and_numbers(spark, item, text, verbatim):
    """Questions made up for the test."""
    found = contaminated(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(9, item)], "item_id long, text string"))
    assert [r.verbatim for r in found.collect()] == ([] if verbatim is None else [verbatim])


def test_languages_and_quality_on_held_out_texts(spark):
    rng = random.Random(1)
    words = {"xa": ["tok", "mik", "ral"], "xb": ["oue", "aie", "eau"]}
    rows = []
    for k in range(200):
        lang = ("xa", "xb")[k % 2]
        text = " ".join("".join(rng.choices(words[lang], k=rng.randint(1, 3))) for _ in range(60))
        rows.append((k, text.upper().replace(" ", "!! ") if k % 5 == 0 else text, lang, int(k % 5 != 0)))
    rows += [(900, None, None, None), (901, "123 !!", None, None), (902, "", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")
    got = {r["id"]: r for r in identify(df, learn_languages(df.filter("doc_id < 120 AND lang IS NOT NULL"))).collect()}
    assert all(got[k].lang_pred == lang for k, _, lang, _ in rows[120:200])
    assert all(got[k].lang_pred == "und" for k in (900, 901, 902)) and all(0 <= r.score <= 1 for r in got.values())
    scores = {r.doc_id: r.score for r in quality_scores(df, learn_quality(df, df.filter("doc_id < 120"))).select("row.doc_id", "score").collect()}
    assert all((scores[k] >= 0.5) == (k % 5 != 0) for k in range(120, 200)) and 0 <= scores[900] <= 1


def test_quality_by_wording_in_one_passage(spark):
    """Made-up texts of like form: bad ones have some words of another kind, somewhere in a long text."""
    rng = random.Random(2)
    word = lambda letters: "".join(rng.choices(letters, k=5))
    common, good, bad = ([word(x) for _ in range(n)] for x, n in (("abcdefgh", 400), ("ijklmnop", 60), ("qrstuvwx", 60)))
    rows = []
    for k in range(600):
        text = rng.choices(common, k=rng.choice([60, 300]))
        at = rng.randrange(len(text) - 40)
        text[at : at + 40 : 3] = rng.choices(good if k % 2 else bad, k=14)
        rows.append((k, " ".join(text), k % 2))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = learn_quality(df, df.filter("doc_id < 400"))
    right = quality_scores(df.filter("doc_id >= 400"), model).filter("(score >= 0.5) = (row.quality = 1)").count()
    assert right >= 190
    few = learn_quality(df, df.filter("doc_id < 400"), passages=1)
    assert quality_scores(df, few).count() == 600


def test_a_language_with_little_text_keeps_its_words(spark):
    rows = [(k, "tok mik ral " * 1500, "xa") for k in range(100)] + [(100, "gub wez", "xb")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify(df.filter("doc_id >= 99"), learn_languages(df)).collect()
    assert {r["id"]: r.lang_pred for r in got} == {99: "xa", 100: "xb"}


def test_url_verdicts(spark):
    urls = [f"https://a{k}.Example.net/{p}/{k}" for k in range(30) for p in ("en", "de")] + ["http://x.org/en/1", "http://x.org/de/1", "no url", None, "http://net?q"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r["id"]: r for r in url_verdicts(df, [("block", "net/"), ("allow", "example.net/en/")]).collect()}
    assert (rows[0].host, rows[0].path, rows[0].rule, rows[0].verdict) == ("a0.example.net", "/en/0", "example.net/en/", "allow")
    assert (rows[1].rule, rows[1].verdict) == ("net/", "block")
    assert [(rows[k].rule, rows[k].verdict) for k in (60, 61)] == [(None, "allow"), (None, "block")]
    assert [(rows[k].host, rows[k].path) for k in (62, 63, 64)] == [("", ""), ("", ""), ("net", "")]


def best_rule(tokens, labelled, min_support=0.01, min_confidence=0.7):
    """The mined rule for a URL's tokens, from all their combinations."""
    best = None
    for size in range(1, len(tokens) + 1):
        for some in itertools.combinations(sorted(tokens), size):
            verdicts = collections.Counter(verdict for held, verdict in labelled if held.issuperset(some))
            for verdict, n in verdicts.items():
                if n >= min_support * len(labelled) and n >= min_confidence * verdicts.total():
                    best = max(best or (), (n / verdicts.total(), n / len(labelled), size, " ".join(some), verdict))
    return best


def test_mined_url_rules_equal_all_combinations(spark):
    rng = random.Random(8)
    urls = ["https://" + rng.choice(["a.net", "b.a.net", "c.org", "d.org"]) + "".join(f"/{rng.choice('pqrst')}" for _ in range(rng.randint(0, 4))) for _ in range(150)]
    urls += ["https://a.net/deep/er/still"] * 9 + ["https://d.org/er/p", "https://d.org/deep/still"]
    found = url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [("block", "a.net/"), ("allow", "c.org/"), ("allow", "a.net/p")]).collect()
    tokens = [{f"host:{x}" for x in r.host.split(".")} | {f"path:{x}" for x in r.path.split("/") if x} for r in found]
    labelled = [(held, r.verdict) for held, r in zip(tokens, found, strict=True) if r.rule]
    for held, r in zip(tokens, found, strict=True):
        if not r.rule:
            best = best_rule(held, labelled)
            assert (r.mined, r.verdict) == ((best[3], best[4]) if best else (None, "allow"))


def test_deep_urls_are_mined_in_time(spark):
    deep = "https://a.net/" + "/".join(f"step{chr(97 + k)}" for k in range(26)) + "/x/y/z/w"
    urls = [deep] * 20 + [f"https://c{chr(97 + k % 26)}.org/p" for k in range(100)] + [deep.replace("a.net", "b.com")]
    found = url_verdicts(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [("block", "a.net/"), ("allow", "org/")])
    assert [r.verdict for r in found.filter("id = 120").collect()] == ["block"]


def test_licenses_come_from_the_file_or_the_nearest_folder(spark):
    rows = [
        ("LICENSE", "Released under the MIT License."), ("a/b/COPYING.txt", "x y\nLicensed under the Apache License, Version 2.0.\n"),
        ("a/b/c/f.py", "code"), ("a/f.py", None), ("a/b/g.py", "This work is licensed under the GNU General Public License, version 3."), (None, "z"),
    ]  # made-up tree
    got = {r.path: (r.license, r.inherited_from) for r in file_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", None), "a/b/COPYING.txt": ("Apache-2.0", None), "a/b/c/f.py": ("Apache-2.0", "a/b"),
        "a/f.py": ("MIT", ""), "a/b/g.py": ("GPL-3.0", None), None: (None, None),
    }


HEADER = """#!/bin/sh
# frob: turns foos into bars
# Copyright (C) 2019 Jo Doe
#
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,
# but WITHOUT ANY WARRANTY; without even the implied warranty of
# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
# GNU General Public License for more details.
#
# You should have received a copy of the GNU General Public License
# along with this program.  If not, see <http://www.gnu.org/licenses/>.

frob --all | sort > out.txt
"""


def test_whole_licences_and_wrapped_headers(spark):
    """Files made up for the test, around real licence texts without their titles."""
    wrap = lambda text, mark="": "\n".join(mark + line for line in textwrap.wrap(text, 60))
    jo = "Copyright (c) 2020 Jo Doe\n\n"
    code = "\n".join(f"int value_{k} = compute({k}, the_use_of_{k});" for k in range(300))
    texts = {
        "mit/LICENSE": jo + wrap(lt.MIT_GRANT + lt.MIT_REST), "mit/src/a.c": code, "grant/LICENSE": wrap(lt.MIT_GRANT),
        "bsd2/COPYING": jo + wrap(lt.BSD_GRANT + lt.BSD_REST), "bsd3/LICENSE.txt": jo + wrap(lt.BSD_GRANT + lt.BSD_NAMES.replace("the copyright holder", "Frob Inc.") + lt.BSD_REST),
        "x/a.c": "/*\n" + wrap(lt.APACHE_HEADER, " * ") + "\n */\n" + code, "x/frob.sh": HEADER, "x/two.sh": HEADER.replace("version 3", "version 2"), "x/less.sh": HEADER.replace("GNU General", "GNU Lesser General"),
        "x/tag.py": "# SPDX-License-Identifier: MIT\nimport os\n" + code, "x/later.py": "# SPDX-License-Identifier: GPL-2.0-or-later\n", "x/other.py": "# SPDX-License-Identifier: Zlib\n",
        "x/old.py": "# Licensed under the Apache License, Version 1.1.\n", "x/prose": "The software is free to use, and we hope that it is of use to all of you.\n" * 50, "x/none": "",
    }
    got = {r.path: r.license for r in file_licenses(spark.createDataFrame(list(texts.items()), "path string, text string")).collect()}
    assert got == {
        "mit/LICENSE": "MIT", "mit/src/a.c": "MIT", "grant/LICENSE": "MIT", "bsd2/COPYING": "BSD-2-Clause", "bsd3/LICENSE.txt": "BSD-3-Clause",
        "x/a.c": "Apache-2.0", "x/frob.sh": "GPL-3.0", "x/two.sh": "GPL-2.0", "x/less.sh": "LGPL-3.0", "x/tag.py": "MIT", "x/later.py": "GPL-2.0", "x/other.py": None,
        "x/old.py": None, "x/prose": None, "x/none": None,
    }


def test_empty_tables(spark, docs):
    assert file_licenses(spark.createDataFrame([], "path string, text string")).count() == 0
    none = docs.filter("false")
    assert jaccard_components(none).count() == without_repeats(none).count() == contaminated(none, none.withColumn("item_id", F.lit(1))).count() == 0
    assert identify(none, learn_languages(none.withColumn("lang", F.lit("x")))).count() == 0
    assert score_texts(docs, learn_grams(none)).count() == docs.count()
    assert quality_scores(docs, learn_quality(docs, none.withColumn("quality", F.lit(1)))).filter("score = 0.5").count() == docs.count()
    assert url_verdicts(spark.createDataFrame([], "page_id long, url string"), []).count() == 0
    vectors = whole_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert top_matches(vectors, vectors).count() == 0
