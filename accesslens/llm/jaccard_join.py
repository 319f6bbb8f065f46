"""Near-duplicate texts by a grouped prefix join on word shingles.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least 3/4. With all shingles in one fixed order, rare ones first, linked texts
must share a shingle within the first quarter of each set, its prefix. The join
therefore looks at prefixes only:

1. Count shingles into a table of fixed size, which gives the order. Shingles
   that share a place count together; the order stays valid and a shingle has
   to stand out from its neighbours to move back, so the pairs that slip
   through grow no faster than the corpus.
2. Texts with the same set form a class, and classes with the same size and
   prefix form a group. Only groups take part in the join.
3. Stars: compare each class with its group's first class and each group with
   the first group that shares a shingle, and classes with the first class that
   has the same smallest shingle under one of several hashes. This connects large
   families of near copies with few comparisons for each member.
4. Bridges: where a shingle still occurs in several connected parts, compare each
   of its groups with one group of the largest part there. The parts of a large
   family thus meet in a few comparisons for each group, not in all pairs.
5. Pairs: groups that share a shingle but are not yet connected are compared
   member by member, unless size and position show that they cannot link.
6. Candidates whose sets fall too differently into a few hundred hash buckets
   cannot link. The others are verified on their whole sets, and components
   follow from the links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import add_up, components, may_hold, membership, staged
from accesslens.llm.text import mix, shingle_hashes, slabs, word_hashes

PLACES = 1 << 20
BUCKETS = 256
SALTS = mix(np.arange(1, 13, dtype=np.uint64))
#: Linked sets of sizes m and n share at least 3/7 of m + n shingles, which is a similarity of 3/4.
ENOUGH = "7 * {shared} >= 3 * ({m} + {n})"
#: They differ in at most (m + n) / 7 shingles, so no more buckets can differ in being even or odd. Null where a side stands for several sets.
CLOSE = "7 * (" + " + ".join(f"bit_count(x.odd[{k}] ^ y.odd[{k}])" for k in range(BUCKETS // 64)) + ") <= x.n + y.n"


def shingle_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The sorted shingle set of each text in the batch's second column."""
    for slab in slabs(batch.column(1)):
        words, hashes = word_hashes(slab)
        shingles, bounds = shingle_hashes(hashes, words.bounds, width)
        for i in range(len(bounds) - 1):
            own = np.sort(shingles[bounds[i] : bounds[i + 1]])
            yield own[np.concatenate(([True], own[1:] != own[:-1]))] if len(own) > 1 else own


def digest(own: np.ndarray) -> bytes:
    """128 bits that tell sets apart."""
    salted = mix(own ^ np.uint64(0x5851F42D4C957F2D))
    sums = np.array([own.sum(dtype=np.uint64), salted.sum(dtype=np.uint64)], np.uint64)
    return mix(sums + np.uint64(len(own))).tobytes()


def signatures(texts: DataFrame, width: int) -> DataFrame:
    """``id``, set size ``n``, ``digest`` of the set, its ``buckets`` (counts by hash) and which are ``odd``, ``least`` shingles and ``prefix`` of every text."""

    def fill(batch: pa.RecordBatch, counts: np.ndarray) -> None:
        for slab in slabs(batch.column(1)):
            words, hashes = word_hashes(slab)
            shingles, _ = shingle_hashes(hashes, words.bounds, width)
            counts += np.bincount((shingles >> np.uint64(44)).astype(np.int64), minlength=PLACES)

    counts = np.minimum(add_up(texts, PLACES, fill), 2**31 - 1).astype(np.int32)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, buckets, odd, least, prefixes = [], [], [], [], [], []
            for own in shingle_sets(batch, width):
                n = len(own)
                order = np.argsort(counts[(own >> np.uint64(44)).astype(np.int64)], kind="stable")
                sizes.append(n)
                digests.append(digest(own))
                held = np.bincount(own & np.uint64(BUCKETS - 1), minlength=BUCKETS)
                buckets.append(np.minimum(held, 255).astype(np.uint8).tobytes())
                odd.append(np.packbits(held & 1 == 1).view(np.int64))
                least.append([int(((own ^ salt) * SALTS[-1]).min()) >> 1 for salt in SALTS] if n else [])
                prefixes.append(own[order[: n - (3 * n + 3) // 4 + 1]])
            ends = np.concatenate(([0], np.cumsum([len(x) for x in prefixes]))).astype(np.int32)
            flat = np.concatenate([*prefixes, np.zeros(0, np.uint64)]).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(buckets, pa.binary()),
                    pa.array(odd, pa.list_(pa.int64())),
                    pa.array(least, pa.list_(pa.int64())),
                    pa.ListArray.from_arrays(ends, flat),
                ],
                ["id", "n", "digest", "buckets", "odd", "least", "prefix"],
            )

    return texts.mapInArrow(sign, "id long, n long, digest binary, buckets binary, odd array<long>, least array<long>, prefix array<long>")


def promising(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Those pairs of classes ``(a, b)`` whose bucket counts leave room for a link, with both ids and digests."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(*[F.col(c).alias(f"{side}_{c}") for c in ("class", "id", "digest", "buckets")]).withColumnRenamed(f"{side}_class", side), side)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, BUCKETS).astype(np.int64) for c in ("a_buckets", "b_buckets"))
            room = 7 * np.minimum(x, y).sum(axis=1) >= 3 * (x + y).sum(axis=1)
            full = (np.maximum(x, y) == 255).any(axis=1)  # a full bucket may hold more
            yield batch.drop_columns(["a_buckets", "b_buckets"]).filter(pa.array(room | full))

    names = ["a", "b", "a_id", "a_digest", "b_id", "b_digest"]
    return pairs.select(*names, "a_buckets", "b_buckets").mapInArrow(compare, pairs.select(names).schema)


def verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Those pairs of classes ``(a, b)`` whose whole sets are similar enough.

    Only texts that may belong to a pair are read into sets again, so few more
    than those travel.
    """
    pairs = staged(promising(staged(pairs, "candidates"), classes), "pairs")
    flags = membership(pairs.select(F.explode(F.array("a_id", "b_id"))))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(flags, batch.column(0).fill_null(0).to_numpy())))
            found = [(digest(own), own.tobytes()) for own in shingle_sets(batch, width)]
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.binary()) for k in (0, 1)], ["digest", "shingles"])

    found = texts.mapInArrow(sets, "digest binary, shingles binary").groupBy("digest").agg(F.first("shingles").alias("shingles"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                at = np.minimum(np.searchsorted(x, y), len(x) - 1)
                keep.append(7 * int((x[at] == y).sum()) >= 3 * (len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    both = pairs.select("a", "b", "a_digest", "b_digest").join(found.toDF("a_digest", "x"), "a_digest")
    both = both.join(found.toDF("b_digest", "y"), "b_digest").select("a", "b", "x", "y")
    return both.mapInArrow(compare, "a long, b long")


def open_postings(links: DataFrame, members: DataFrame, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``part`` that links put each class in, and the postings of shingles that still occur in several parts."""
    found = components(links).withColumnRenamed("node", "class")
    parts = members.select("class", "group", "n").join(found, "class", "left").withColumn("part", F.coalesce("component", "class"))
    parts = staged(parts.select("class", "group", "part", "n"), "parts")
    sides = staged(parts.select("group", "n", "part").distinct(), "sides")
    placed = postings.select("shingle", "group", "at").join(sides, "group")
    # A group whose members are not all connected is a pair with itself, under a shingle of its own.
    alone = sides.groupBy("group").agg(F.count("*").alias("parts")).filter("parts > 1").join(sides, "group")
    alone = staged(alone.select(F.col("group").alias("shingle"), "group", "n", F.lit(0).alias("at"), "part"), "alone")
    placed = placed.select("shingle", "group", "n", "at", "part").union(alone)
    mixed = placed.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low <> high")
    return parts, staged(placed.join(mixed.select("shingle"), "shingle"), "open-postings")


def across_parts(parts: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs of classes ``(a, b)``: under each open shingle, a class of every group and one of the part that has most groups there.

    That one is drawn anew for each shingle, so a group meets many members of a
    large part of which only some may be similar enough.
    """
    drawn = F.min(F.struct(F.xxhash64("group", "shingle").alias("draw"), "group", "n", "at")).alias("end")
    ends = placed.groupBy("shingle", "part").agg(F.count("*").alias("size"), drawn)
    ends = ends.groupBy("shingle").agg(F.max(F.struct("size", "part", "end")).alias("most")).select("shingle", F.col("most.part").alias("end_part"), "most.end")
    across = placed.join(ends, "shingle").filter("part <> end_part")
    enough = ENOUGH.format(shared="least(n - at, end.n - end.at)", m="n", n="end.n")
    across = across.filter(enough).selectExpr("group AS g", "part AS p", "end.group AS h", "end_part AS q").distinct()
    across = staged(across, "across")
    first = parts.groupBy("group", "part").agg(F.min("class").alias("class")).select("class", "group", "part")
    bridges = across.join(first.toDF("a", "g", "p"), ["g", "p"]).join(first.toDF("b", "h", "q"), ["h", "q"])
    return bridges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()


def jaccard_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5) -> DataFrame:
    """Shingle count and near-duplicate component of every row of ``docs``.

    Returns ``id``, ``n_shingles`` (size of the set of distinct shingles of
    ``width`` words; a shorter text is one shingle) and ``component_id``, the
    smallest id that links reach, in any number of rows equal to the input's.

    Null, empty and blank texts have no shingles and are only linked to
    themselves. Repeated rows come back as often as they came. A row whose id is
    null gets the smallest id of its component, null if that has none. Other
    columns of ``docs`` are not used.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = staged(signatures(texts, width), "signatures")

    prefix = F.xxhash64("prefix").alias("p"), F.hash("prefix").alias("q")
    classes = signed.filter("n > 0").select("id", "n", "digest", "buckets", "odd", "least", *prefix).groupBy("digest")
    classes = classes.agg(F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n", "buckets", "odd", "least", "p", "q")])
    classes = staged(classes.withColumn("class", F.monotonically_increasing_id()), "classes")
    groups = classes.groupBy("n", "p", "q").agg(F.min("class").alias("group"))
    members = staged(classes.select("class", "digest", "n", "p", "q").join(groups, ["n", "p", "q"]).select("class", "group", "n", "digest"), "members")

    # The first class of a group carries the group's prefix. Shingles of one group alone join nothing.
    prefixes = signed.filter("n > 0").groupBy("digest").agg(F.first("prefix").alias("prefix"))
    firsts = members.filter("class = group").select("group", "n", "digest").join(prefixes, "digest")
    postings = firsts.select("group", "n", F.posexplode("prefix").alias("at", "shingle"))
    shared = postings.groupBy("shingle").agg(F.min("group").alias("hub"), F.count("*").alias("groups")).filter("groups > 1")
    postings = staged(postings.join(shared.select("shingle", "hub"), "shingle"), "postings")

    hubs = postings.filter("group = hub").select("shingle", F.col("n").alias("hub_n"), F.col("at").alias("hub_at"))
    enough = ENOUGH.format(shared="least(n - at, hub_n - hub_at)", m="n", n="hub_n")
    stars = postings.filter("group <> hub").join(hubs, "shingle").filter(enough).select(F.col("group").alias("a"), F.col("hub").alias("b"))
    stars = stars.union(members.filter("class <> group").select("class", "group").toDF("a", "b"))
    alike = classes.select("class", F.posexplode("least").alias("salt", "least"))
    heads = alike.groupBy("salt", "least").agg(F.min("class").alias("head"), F.count("*").alias("size")).filter("size > 1")
    alike = alike.join(heads, ["salt", "least"]).filter("class <> head").select("class", "head")
    stars = stars.union(alike).distinct()
    links = staged(verified(stars, classes, texts, width), "star-links")

    # From here on, a class and its part say what all earlier links said, in fewer steps.
    parts, placed = open_postings(links, members, postings)
    links = parts.selectExpr("class AS a", "part AS b").union(verified(across_parts(parts, placed), classes, texts, width))
    parts, placed = open_postings(links, members, postings)
    links = parts.selectExpr("class AS a", "part AS b")
    single = parts.join(classes.select("class", "odd"), "class").groupBy("group", "part").agg(F.when(F.count("*") == 1, F.first("odd")).alias("odd"))
    placed = placed.join(single, ["group", "part"])
    x, y = placed.alias("x"), placed.alias("y")
    enough = ENOUGH.format(shared="least(x.n - x.at, y.n - y.at)", m="x.n", n="y.n")
    open_pairs = x.join(y, F.expr(f"x.shingle = y.shingle AND x.part < y.part AND {enough} AND coalesce({CLOSE}, true)"))
    open_pairs = open_pairs.selectExpr("x.group AS g", "x.part AS p", "y.group AS h", "y.part AS q").distinct()
    open_pairs = staged(open_pairs, "open-pairs")
    parts = parts.select("class", "group", "part")
    pairs = open_pairs.join(parts.toDF("a", "g", "p"), ["g", "p"]).join(parts.toDF("b", "h", "q"), ["h", "q"]).select("a", "b")
    links = links.union(verified(pairs, classes, texts, width))

    found = components(links).withColumnRenamed("node", "class")
    found = classes.select("class", "digest", "id").join(found, "class", "left").withColumn("part", F.coalesce("component", "class"))
    found = staged(found.select("digest", "id", "part"), "found")
    names = found.groupBy("part").agg(F.min("id").alias("component_id"))
    found = found.join(names, "part").select("digest", "component_id")
    result = signed.select("id", "n", "digest").join(found, "digest", "left")
    own = F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id"))
    return result.select("id", F.col("n").alias("n_shingles"), own.alias("component_id"))
