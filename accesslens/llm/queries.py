"""The corpus operators over a folder of stored tables, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.llm.decontaminate import contaminated
from accesslens.llm.filter_audit import COUNTERS, interactions, start_audit
from accesslens.llm.hard_negatives import hard_negatives
from accesslens.llm.hard_negatives import whole_vectors as labelled_vectors
from accesslens.llm.impact_search import top_matches, whole_vectors
from accesslens.llm.jaccard_join import jaccard_components
from accesslens.llm.language import identify, learn_languages
from accesslens.llm.ngram_model import learn_grams, score_texts
from accesslens.llm.pieces import decode, encode, load_pieces
from accesslens.llm.quality import learn_quality, quality_scores
from accesslens.llm.repeats import without_repeats
from accesslens.llm.staging import staged
from accesslens.llm.token_counts import token_count
from accesslens.llm.url_rules import url_verdicts
from accesslens.session import new_run_dir

URL_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"), ("allow", "org/fr/"))


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(id_column: str, folds: int) -> Column:
    """A fixed split of rows into folds, from the checksum of the id's text."""
    return F.crc32(F.col(id_column).cast("string")) % folds


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, as is or with other numbers, names or units."""
    found = contaminated(table(spark, tables, "documents"), table(spark, tables, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labelled ones outside the held-out fifth."""
    docs = table(spark, tables, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = learn_languages(docs.filter(~held_out & F.col("lang").isNotNull()))
    found = identify(docs, model).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    return jaccard_components(table(spark, tables, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What removing every 100-byte string that starts earlier leaves of each document."""
    found = without_repeats(table(spark, tables, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page by its URL."""
    found = url_verdicts(table(spark, tables, "pages"), URL_RULES)
    return found.withColumnRenamed("id", "page_id")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = whole_vectors(table(spark, tables, "embeddings"))
    return top_matches(vectors.filter("id % 20 = 0"), vectors, 20)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out third."""
    docs, labels = table(spark, tables, "documents"), table(spark, tables, "labels")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    model = learn_quality(docs, labels.filter(~held_out))
    found = quality_scores(docs.select("doc_id", "text"), model).select("row.doc_id", "score")
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_pieces(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """The best segmentations of every document into vocabulary pieces, and whether the pieces spell it again.

    ``model`` is the path of a SentencePiece model file, by default the one in the folder TOKENIZER_DIR.
    """
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = table(spark, tables, "documents")
    checksum = F.xxhash64(F.coalesce("text", F.lit("")))
    # Written in between, so that a task never needs two Python workers at once.
    encoded = staged(encode(docs.select("doc_id", "text", checksum.alias("checksum")), pieces), "pieces")
    intact = (checksum == F.col("row.checksum")).alias("intact")
    return decode(encoded, pieces).select("row.doc_id", F.size("pieces").alias("n_pieces"), "pieces", "score", "others", intact)


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document with an n-gram model of those outside the held-out fifth."""
    docs = table(spark, tables, "documents")
    held_out = F.coalesce(fold("doc_id", 5) == 1, F.lit(False))
    found = score_texts(docs, learn_grams(docs.filter(~held_out))).withColumnRenamed("id", "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def hard_negative_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """For every hundredth vector: its nearest of the same label, and the nearest others that score 80 to 100 % of each.

    Every seventh vector gets a wrong label first, as hand-made labels have them.
    """
    rows = table(spark, tables, "embeddings")
    wrong = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = labelled_vectors(rows.withColumn("label", wrong))
    return hard_negatives(vectors.filter("vec_id % 100 = 0"), vectors)


def filter_interactions(spark: SparkSession, tables: str, batch: int = 64 << 30) -> DataFrame:
    """What each of five text filters removes in every order, by language; ``batch`` bounds the bytes of a micro-batch."""
    stored, run = table(spark, tables, "documents"), new_run_dir(spark, "filter-audit")
    # A file source lists folders; the one-name glob also finds a table that is a single file.
    docs = spark.readStream.schema(stored.schema).option("basePath", tables).option("maxBytesPerTrigger", batch)
    docs = docs.parquet(f"{tables}/{{documents.parquet}}")
    counters = f"{run}/counters"
    start_audit(docs, table(spark, tables, "labels"), counters, f"{run}/checkpoint", stored.count()).awaitTermination()
    return interactions(spark.read.schema(COUNTERS).parquet(counters))


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``vocabulary`` is the path of a byte-level BPE file, by default the one in the folder TOKENIZER_DIR.
    """
    tokens = token_count(spark, vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    found = table(spark, tables, "documents").select("doc_id", size.alias("n_bytes"), tokens(F.col("text")).alias("n_tokens"))
    return found.withColumn("over_limit", F.col("n_tokens") > limit)
