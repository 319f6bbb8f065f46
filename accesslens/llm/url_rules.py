"""Verdicts on URLs: given rules first, then association rules mined from what those rules label.

All of it is DataFrame work. FP-growth finds the token combinations that are
frequent among URLs with a verdict; combinations with enough support and
confidence become rules. An inverted index from item to rule matches them: a
rule applies when a URL has as many of its items as the rule has.

Tokens that only occur together, such as the steps of one deep path, are one item.
Every combination of them has the same support, so mining them one by one would
double the work with each step and find nothing new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
VERDICT = "verdict="


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What stands between the first ``://`` and the path, A-Z lower-cased, and the path; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits, and its verdict. ``rules`` pairs verdicts with a host and path such as ``example.net/en/``."""
    rule = verdict = None
    for what, text in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        name, _, start = text.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        rule = F.when(fits, text) if rule is None else rule.when(fits, text)
        verdict = F.when(fits, what) if verdict is None else verdict.when(fits, what)
    none = F.lit(None).cast("string")
    return (none, none) if rule is None else (rule, verdict)


def url_tokens(host: Column, path: Column) -> Column:
    """Labels of the host, and steps of the path with each number as ``#``."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    steps = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, r"[0-9]+", "#")))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, steps), lambda x: F.length(x) > 5)))


def token_items(labelled: DataFrame) -> DataFrame:
    """The ``item`` of each ``token``: the smallest of the tokens that occur in exactly the same URLs."""
    kinds = labelled.select("tokens").distinct().withColumn("kind", F.xxhash64("tokens"))
    where = kinds.select(F.explode("tokens").alias("token"), "kind").groupBy("token")
    where = where.agg(F.count("*").alias("n"), F.sum(F.col("kind").cast("decimal(38,0)")).alias("sum"), F.bit_xor("kind").alias("xor"))
    # Tokens of one item stand together in a URL, so a group is no longer than that.
    alike = where.groupBy("n", "sum", "xor").agg(F.collect_set("token").alias("alike"))
    return alike.select(F.explode("alike").alias("token"), F.array_min("alike").alias("item"))


def mined_rules(labelled: DataFrame, items: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules ``items``, ``verdict``, ``confidence``, ``support`` from rows of ``tokens`` and ``verdict``."""
    kinds = labelled.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    kinds = staged(kinds.join(items, "token").groupBy("tokens").agg(F.collect_set("item").alias("items")), "url-items")
    baskets = labelled.join(kinds, "tokens").select(F.concat("items", F.array(F.concat(F.lit(VERDICT), "verdict"))).alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets).associationRules
    found = found.filter(F.col("consequent")[0].startswith(VERDICT))
    verdict = F.substring(F.col("consequent")[0], len(VERDICT) + 1, 1000)
    return found.select(F.array_sort("antecedent").alias("items"), verdict.alias("verdict"), "confidence", "support")


def url_verdicts(
    pages: DataFrame,
    rules: Sequence[tuple[str, str]],
    id_column: str = "page_id",
    url_column: str = "url",
    min_support: float = 0.01,
    min_confidence: float = 0.7,
    otherwise: str = "allow",
) -> DataFrame:
    """Judge every URL: ``id``, ``host``, ``path``, ``rule``, ``verdict``, ``mined``, ``confidence``.

    ``rule`` is the longest given rule that fits, else null; its verdict holds.
    Other URLs get the verdict of the mined rule with the highest confidence
    (then support, then most tokens), shown in ``mined``, or ``otherwise`` if
    none applies. A URL that is null or has no ``://`` has an empty host and
    path. Repeated rows and null ids come back as they came.
    """
    host, path = host_and_path(F.col(url_column).cast("string"))
    judged = pages.select(F.col(id_column).alias("id"), host.alias("host"), path.alias("path"))
    rule, verdict = given_rule(F.col("host"), F.col("path"), rules)
    judged = judged.withColumns({"rule": rule, "given": verdict, "tokens": url_tokens(F.col("host"), F.col("path"))})

    labelled = judged.filter("given IS NOT NULL").select("tokens", F.col("given").alias("verdict"))
    items = staged(token_items(labelled), "token-items")
    mined = staged(mined_rules(labelled, items, min_support, min_confidence), "url-rules")
    index = mined.select(F.explode("items").alias("item"), F.col("items").alias("rule_items"), "verdict", "confidence", "support")
    # URLs with the same tokens share one lookup. One token of an item says as much as all of them.
    kinds = judged.filter("given IS NULL").select("tokens").distinct()
    kinds = kinds.select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    hits = kinds.groupBy("tokens", "item").agg(F.collect_list("token").alias("held")).join(index, "item")
    hits = hits.groupBy("tokens", "rule_items", "verdict", "confidence", "support").agg(F.count("*").alias("items"), F.flatten(F.collect_list("held")).alias("held"))
    hits = hits.filter(F.col("items") == F.size("rule_items")).withColumns({"size": F.size("held"), "mined": F.concat_ws(" ", F.array_sort("held"))})
    best = hits.groupBy("tokens").agg(F.max(F.struct("confidence", "support", "size", "mined", "verdict")).alias("best"))
    # Read from files, both sides of the join are dealt out alike, so that Spark can split a frequent kind of URL.
    judged = judged.join(staged(best, "url-kinds"), "tokens", "left")
    open_ = F.col("given").isNull()
    return judged.select(
        "id", "host", "path", "rule",
        F.coalesce("given", "best.verdict", F.lit(otherwise)).alias("verdict"),
        F.when(open_, F.col("best.mined")).alias("mined"),
        F.when(open_, F.col("best.confidence")).alias("confidence"),
    )
