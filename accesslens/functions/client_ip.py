"""Client IP from the X-Forwarded-For header.

The client is the first entry of the comma-separated hop list, taken as it is:
no trimming, case folding, validation, or fall-back to the peer address, so
``-``, ``unknown`` and the empty string are ordinary clients.

A header is unusable when it is null or made of commas only. This is the rule
of a split that drops trailing empty tokens: ``""`` still yields one empty
token, ``",x"`` yields ``""`` first, while ``","`` and ``",,,"`` yield none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def usable_xff(xff: Column | str) -> Column:
    """True when the header names a client; false (never null) otherwise."""
    xff = F.col(xff) if isinstance(xff, str) else xff
    return F.coalesce((xff == F.lit("")) | xff.rlike("[^,]"), F.lit(False))


def client_ip(xff: Column | str) -> Column:
    """Text before the first comma, or the whole header if it has none.

    Null when the header is unusable.
    """
    xff = F.col(xff) if isinstance(xff, str) else xff
    return F.when(usable_xff(xff), F.substring_index(xff, ",", 1))
