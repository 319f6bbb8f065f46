"""How the filters of a corpus interact: what each removes, alone and behind the others, in every order.

Five filters judge a document (see ``FILTERS``). Four need its text only. The
fifth, "repeats a text with a smaller id", needs the whole corpus, and the
corpus arrives in micro-batches:

1. Each micro-batch folds its copies of a text, so that a text with very many copies
   makes a few rows, and looks up the quality labels.
2. State keyed by text, in buckets of a few thousand texts, holds the smallest id so far.
   Every row counts as a repeat, except the holder of that id. When a smaller id arrives,
   the earlier holder's count is taken back and it counts as a repeat from then on.
3. The changes are added up by part of the corpus and set of failed filters, and
   appended to a table of counters. Its size depends on the number of batches, parts and
   filter sets, not on documents. New files only add to it.

``interactions`` reads the counters and plays all 120 orders on them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

#: The filters and what a document that fails them is like.
FILTERS = {
    "A": "has under 100 words",
    "B": "repeats its words: under 80 distinct ones in 100",
    "C": "shouts: over 10 capital letters A-Z in 100 characters",
    "D": "holds one of # $ % & * |",
    "E": "repeats a text with a smaller id",
}
#: What is counted apart: the part, the filters failed (E aside), and the labels.
GROUP = ["part", "failed", "good", "toxic"]
CHANGES = "part string, failed string, good boolean, toxic boolean, n long"
COUNTERS = CHANGES + ", batch long"
FOLDED = "text_key binary, id long, part string, failed string, good boolean, toxic boolean, n long"
#: Texts whose state is kept together; each alone would cost a call.
BUCKET = 2_000


def failed_by_text(text: Column) -> Column:
    """Letters of the filters that a text fails by itself. Words are runs without ASCII white space."""
    words = F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda x: x != "")
    # The array is read twice but made once.
    words = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0]
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    return F.concat(
        F.when(words["all"] < 100, "A").otherwise(""),
        F.when(words["distinct"] * 100 < words["all"] * 80, "B").otherwise(""),
        F.when(capitals * 100 > F.length(text) * 10, "C").otherwise(""),
        F.when(text.rlike("[#$%&*|]"), "D").otherwise(""),
    )


def fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for the copies of a text within a batch that have the same part and labels."""
    for batch in batches:
        keys = ["text_key", *GROUP]
        found = pa.Table.from_batches([batch]).group_by(keys).aggregate([("id", "min"), ("id", "count")])
        found = found.rename_columns([{"id_min": "id", "id_count": "n"}.get(c, c) for c in found.column_names])
        yield from found.select(["text_key", "id", *GROUP, "n"]).to_batches()


def count_repeats(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Changes to the counters by new copies of the texts in one bucket.

    The state is a table in Arrow's stream format: for each text, its copy with the smallest id.
    """
    new = pd.concat(frames).drop(columns="bucket")
    held = pa.ipc.open_stream(state.get[0]).read_pandas() if state.exists else new[:0]
    both = pd.concat([held.assign(held=True), new.assign(held=False)])
    both = both.sort_values(["text_key", "id", "held", *GROUP], ascending=[True, True, False, *[True] * len(GROUP)])
    first = ~both.duplicated("text_key")
    repeats = lambda x: x.assign(failed=x["failed"] + "E")
    lost, won = both[~first & both["held"]].assign(n=1), both[first & ~both["held"]].assign(n=1)
    changes = [repeats(new), repeats(lost), lost.assign(n=-1), won, repeats(won).assign(n=-1)]
    if len(won):
        now = pa.Table.from_pandas(both[first].drop(columns="held"), preserve_index=False)
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, now.schema) as stream:
            stream.write_table(now)
        state.update((sink.getvalue().to_pybytes(),))
    yield pd.concat(changes).groupby(GROUP, as_index=False)["n"].sum()


def start_audit(docs: DataFrame, labels: DataFrame, counters: str, checkpoint: str, texts: int = 0) -> StreamingQuery:
    """Count new documents into the folder ``counters`` and stop when all files are read.

    ``docs`` is a stream with ``doc_id``, ``text`` and ``lang``; ``labels`` a table
    with ``doc_id``, ``quality`` and ``toxic`` (1 if any row of an id says so). A null
    text counts as empty, a null ``lang`` as the part ''. Documents without an id
    come behind all others. A row that repeats an id and its text counts as a later
    copy. A run with the same ``checkpoint`` continues behind the files already counted.
    ``texts`` is about how many documents are expected over time, to size the state; it
    must stay the same for a checkpoint.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("text_key"),
        F.col("doc_id").cast("long").alias("id"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"),
        failed_by_text(text).alias("failed"),
    )
    marks = [F.coalesce(F.max(F.col(name) == 1), F.lit(False)).alias(mark) for name, mark in (("quality", "good"), ("toxic", "toxic"))]
    labels = labels.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("id")).agg(*marks)
    marked = docs.join(labels, "id", "left").select(
        "text_key",
        F.coalesce("id", F.lit(2**63 - 1)).alias("id"),
        "part",
        "failed",
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")],
    )
    changes = (
        marked.mapInArrow(fold_copies, FOLDED)
        .withColumn("bucket", F.pmod(F.xxhash64("text_key"), F.lit(texts // BUCKET + 1)))
        .groupBy("bucket")
        .applyInPandasWithState(
            count_repeats,
            CHANGES,
            "smallest binary",
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )

    def append(batch: DataFrame, number: int) -> None:
        added = batch.groupBy(GROUP).agg(F.sum("n").alias("n")).withColumn("batch", F.lit(number).cast("long"))
        added.coalesce(1).write.mode("append").parquet(counters)

    return (
        changes.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .foreachBatch(append)
        .start()
    )


def interactions(counters: DataFrame) -> DataFrame:
    """Every filter's work at every step of every order, by part.

    Returns a row per ``part``, ``filter_order`` and ``step`` with counts of
    documents: ``kept`` after the step and ``removed`` by it; ``redundant`` ones fail
    its filter but are gone already; ``unique_fails`` fail no other; ``good_lost`` and
    ``toxic_lost`` are removed ones with that label; ``shapley`` is what the filter
    removes over all orders.
    """
    # A batch that was repeated after a failure wrote the same rows again.
    n = counters.dropDuplicates().groupBy(GROUP).agg(F.sum("n").alias("n")).filter("n <> 0")
    orders = F.array(*[F.lit("".join(x)) for x in permutations(FILTERS)])
    steps = n.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))
    letter = F.substring("filter_order", F.col("step"), F.lit(1))
    # The first step that removes the document, or 0.
    first = F.instr(F.call_function("translate", F.col("filter_order"), F.col("failed"), F.lit("-" * len(FILTERS))), "-")
    steps = steps.withColumns({"letter": letter, "first": first})
    removed, fails = F.col("first") == F.col("step"), F.contains(F.col("failed"), F.col("letter"))
    which = {
        "kept": ~F.col("first").between(1, F.col("step")),
        "removed": removed,
        "redundant": fails & (F.col("first") < F.col("step")),
        "unique_fails": F.col("failed") == F.col("letter"),
        "good_lost": removed & F.col("good"),
        "toxic_lost": removed & F.col("toxic"),
    }
    sums = [F.sum(F.when(rows, F.col("n")).otherwise(0)).alias(name) for name, rows in which.items()]
    found = steps.groupBy("part", "filter_order", "step", "letter").agg(*sums)
    return found.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "letter"))).drop("letter")
