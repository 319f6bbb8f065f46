"""Fixed-size summaries and connected components, on small rows made up for the tests."""

import contextlib
import io
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from accesslens.llm import jaccard_join, staging
from accesslens.llm.staging import add_up, components, may_hold, membership


def test_membership_is_small_and_misses_no_id(spark):
    """A flag takes a bit, not a number, on its way to the caller."""
    ids = spark.range(0, 50_000, 5, 7).select(F.when(F.col("id") > 0, F.col("id")))
    tracemalloc.start()
    try:
        flags = membership(ids)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert flags.nbytes == 1 << 19 and peak < 8 << 20
    held = may_hold(flags, np.arange(50_000))
    assert held[::5].all() and held.sum() < 10_500


def test_counts_of_all_tasks_add_up(spark):
    def fill(batch, counts):
        counts += np.bincount(batch.column(0).to_numpy(), minlength=len(counts))

    rows = spark.range(0, 1000, 1, 5).select(F.col("id") % 48)
    assert add_up(rows, 64, fill).tolist() == [21] * 40 + [20] * 8 + [0] * 16
    assert add_up(rows.limit(0), 64, fill).tolist() == [0] * 64


@pytest.mark.parametrize("seed", [1, 2])
def test_components(spark, seed):
    """Chains, a star, random links, links both ways, twice and to oneself."""
    rng = random.Random(seed)
    names = rng.sample(range(10_000), 300)
    links = list(zip(names[:40], names[1:41], strict=True)) + [(names[50], x) for x in names[51:90]]
    links += [tuple(rng.sample(names[100:], 2)) for _ in range(90)]
    links += [(b, a) for a, b in links[::7]] + links[::5] + [(names[95], names[95])]
    part = {x: x for link in links for x in link}
    for a, b in links:
        low, high = sorted((part[a], part[b]))
        part = {x: low if p == high else p for x, p in part.items()}
    del part[names[95]]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(part) and {r["node"]: r.component for r in found} == part


def test_plans_of_near_duplicates_stay_short(spark, monkeypatch):
    """Every stage of a long plan takes memory of the driver, so no written table may need more than a few shuffles."""
    shuffles, write = {}, staging.staged

    def counted(df, label):
        with contextlib.redirect_stdout(io.StringIO()) as plan:
            df.explain()
        shuffles[label] = max(plan.getvalue().count("Exchange"), shuffles.get(label, 0))
        return write(df, label)

    monkeypatch.setattr(staging, "staged", counted)
    monkeypatch.setattr(jaccard_join, "staged", counted)
    words = [f"word{k}" for k in range(60)]
    docs = spark.createDataFrame([(k, " ".join(words[: 60 - k % 3])) for k in range(9)], "doc_id long, text string")
    found = jaccard_join.jaccard_components(docs).collect()
    assert {r.component_id for r in found} == {0} and len(found) == 9
    assert max(shuffles.values()) <= 10, shuffles
