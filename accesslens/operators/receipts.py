"""Did the insert endpoint accept a request? Decided from its logged reply.

A request is accepted only when the reply has HTTP status 200 and its body
is a JSON object whose ``code`` is the integer 200. Everything else was lost
or must be resent:

* ``refused``: status 200 and a JSON object, but ``code`` is missing or is not
  the integer 200 (``"200"`` as text is refused too);
* ``unreadable``: status 200 with a null, empty or non-object body;
* ``http_error``: any other status, 201 included;
* ``no_reply``: no status at all (timeout or I/O error).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACCEPTED = "accepted"
REFUSED = "refused"
UNREADABLE = "unreadable"
HTTP_ERROR = "http_error"
NO_REPLY = "no_reply"


def reply_outcome(status: Column, body: Column) -> Column:
    """The outcome of one reply, as described in the module docstring."""
    # Read as the inside of an array, text after the object is an error or a second entry.
    doc = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    first, second = (F.try_variant_get(doc, f"$[{k}]", "variant") for k in (0, 1))
    is_object = F.coalesce(F.schema_of_variant(first).startswith("OBJECT<"), F.lit(False)) & second.isNull()
    code = F.try_variant_get(doc, "$[0].code", "variant")
    code_is_200 = F.coalesce(
        (F.schema_of_variant(code) == F.lit("BIGINT"))
        & (F.try_variant_get(doc, "$[0].code", "bigint") == F.lit(200)),
        F.lit(False),
    )
    return (
        F.when(status.isNull(), F.lit(NO_REPLY))
        .when(status != F.lit(200), F.lit(HTTP_ERROR))
        .when(~is_object, F.lit(UNREADABLE))
        .when(code_is_200, F.lit(ACCEPTED))
        .otherwise(F.lit(REFUSED))
    )


def insert_receipts(replies: DataFrame) -> DataFrame:
    """One receipt per request: the reply log with double-logged requests removed."""
    outcome = reply_outcome(F.col("http_status"), F.col("body"))
    # The outcome comes first, so that reply bodies stay out of the shuffle.
    return (
        replies.select(
            "request_id",
            "target_table",
            "sent_at",
            "rows_in_request",
            outcome.alias("outcome"),
        )
        .dropDuplicates(["request_id"])
        .select(
            "request_id",
            "target_table",
            "sent_at",
            "rows_in_request",
            (F.col("outcome") == F.lit(ACCEPTED)).alias("accepted"),
            "outcome",
        )
    )


def outcome_summary(receipts: DataFrame) -> DataFrame:
    """Requests and carried rows per target table and outcome."""
    return receipts.groupBy("target_table", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum(F.col("rows_in_request").cast("long")).alias("rows"),
    )
