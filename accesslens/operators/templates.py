"""Templates of request addresses that differ only in ids or search words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import new_run_dir


def address_templates(requests: DataFrame, limit: int = 20) -> DataFrame:
    """The ``template`` of every distinct ``site`` and ``request_uri``, with its number of ``requests``.

    An address is cut before each ``/``, ``?``, ``&`` and ``=``. From left to right, the
    next pieces of all addresses with the same template so far and the same mark are
    counted; more than ``limit`` different ones all become ``*``. Sites are domains in
    lower case, and null is one of its own.

    Below a template with few addresses no piece can exceed the limit, so these are
    finished at once, and only the others go on to the next piece. Every step is
    written down, so its work is never repeated.
    """
    spark = requests.sparkSession
    run = new_run_dir(spark, "address-templates")
    pieces = F.when(F.col("request_uri") == "", F.array().cast("array<string>")).otherwise(F.split("request_uri", "(?=[/?&=])"))
    rows = requests.filter("request_uri IS NOT NULL").groupBy(F.lower("domain").alias("site"), "request_uri")
    rows = rows.agg(F.count(F.lit(1)).alias("requests")).select("*", pieces.alias("rest"), F.lit("").alias("template"))
    step = 0
    while True:
        piece = F.get("rest", F.lit(0))
        rows = rows.withColumns({"piece": piece, "mark": F.regexp_extract(F.coalesce(piece, F.lit("")), "^[/?&=]", 0)})
        branch = [F.coalesce("site", F.lit("")).alias("s"), F.col("site").isNull().alias("no_site"), "template", "mark"]
        sizes = rows.filter("piece IS NOT NULL").groupBy(*branch, "piece").agg(F.count(F.lit(1)).alias("n"))
        sizes = sizes.groupBy("s", "no_site", "template", "mark").agg(F.count(F.lit(1)).alias("pieces"), F.sum("n").alias("addresses"))
        # The others are finished: at most ``limit`` addresses go on from here.
        sizes = sizes.filter(F.col("addresses") > limit)
        joined = rows.select("*", *branch[:2]).join(sizes, ["s", "no_site", "template", "mark"], "left")
        going = F.col("addresses").isNotNull() & F.col("piece").isNotNull()
        kept = F.when(F.col("pieces") > limit, F.concat("mark", F.lit("*"))).otherwise(F.col("piece"))
        template = F.when(going, F.concat("template", kept)).otherwise(F.concat("template", F.array_join("rest", "")))
        rest = F.when(going, F.slice("rest", 2, F.greatest(F.size("rest"), F.lit(1)))).otherwise(F.array().cast("array<string>"))
        joined = joined.select("site", "request_uri", "requests", rest.alias("rest"), template.alias("template"), going.alias("going"))
        joined.write.parquet(f"{run}/step={step}")
        rows = spark.read.schema(joined.schema).parquet(f"{run}/step={step}").filter("going").drop("going")
        if rows.isEmpty():
            return spark.read.parquet(run).filter("NOT going").select("site", "request_uri", "template", "requests")
        step += 1


def page_templates(requests: DataFrame, limit: int = 20) -> DataFrame:
    """Requests and distinct addresses of every site and template (see :func:`address_templates`)."""
    found = address_templates(requests, limit).groupBy("site", "template")
    return found.agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("addresses"))
