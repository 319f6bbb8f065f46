"""From a documents table to token ids: the corpus operators in the order of production.

``run`` applies the stages one after another. Each result is written to the
cluster's shared folder and read again, so a lost executor never costs more than
the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.decontaminate import contaminated
from accesslens.llm.jaccard_join import jaccard_components
from accesslens.llm.pieces import encode, load_pieces
from accesslens.llm.quality import learn_quality, quality_scores
from accesslens.llm.queries import fold, table
from accesslens.llm.repeats import without_repeats
from accesslens.llm.staging import staged


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier scores 1/2 or more. Null texts are scored as empty ones, repeated rows alike."""
    labels = table(spark, sf_dir, "labels")
    model = learn_quality(docs, labels.filter(fold("doc_id", 3) != 1))
    return quality_scores(docs, model).filter("score >= 0.5").select("row.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id of every group of near duplicates, and every document without words.

    Of rows that repeat both id and text, one stays. A row with a null id stays.
    """
    found = jaccard_components(docs)
    kept = found.filter("id IS NULL OR id = component_id").select(F.col("id").alias("kept_id")).distinct()
    kept = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    checksum = "_text_checksum"
    return kept.withColumn(checksum, F.xxhash64("text")).dropDuplicates(["doc_id", checksum]).drop(checksum)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents of which nothing is left go.

    Null texts become empty. Repeated rows count as one text and stay.
    """
    marked = "_marked_text"
    found = without_repeats(docs.withColumn(marked, F.coalesce(F.contains(F.col("text"), F.lit("�")), F.lit(False))))
    # A cut can leave part of a character behind. Its mark goes, unless the text had such marks before.
    valid = F.make_valid_utf8(F.col("kept").cast("string"))
    text = F.when(F.col(f"row.{marked}"), valid).otherwise(F.translate(valid, "�", ""))
    text = F.when(F.col("n_removed") > 0, text).otherwise(F.col("kept").cast("string"))
    found = found.withColumn("text", text).filter("n_removed = 0 OR trim(text) <> ''")
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return found.select(*[columns[c].alias(c) if c in columns else F.col("row").getField(c).alias(c) for c in docs.columns])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item. Null texts contain none; repeated rows share their fate."""
    leaks = contaminated(docs, table(spark, sf_dir, "benchmark")).select(F.col("id").alias("leak_id")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leak_id")), "left_anti")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Segment the remaining texts; ``pieces`` holds the ids to train on."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode(docs, pieces).select("row.doc_id", "row.lang", "row.source", "pieces", "score", "others")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", one_of_each),
    ("repeated passages", new_passages),
    ("benchmark", without_benchmark),
    ("pieces", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
