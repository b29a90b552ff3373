"""Join helpers that broadcast a side only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup table may have to be broadcast.  Dictionary
# rows (dimension, name, code) take about 100 bytes, so this keeps a broadcast
# near 25 MB per executor; a larger lookup is joined with a shuffle instead.
BROADCAST_MAX_ROWS = 250_000


def join_lookup(big: DataFrame, small: DataFrame, on, how: str = "left",
                max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join a lookup table, broadcasting it only when its row count is bounded.

    The count runs on the lookup side alone (a dictionary or rule table); above
    ``max_rows`` the planner's shuffle join is used instead.
    """
    if small.count() <= max_rows:
        small = F.broadcast(small)
    return big.join(small, on, how)


# A key is common when it has more rows than this, and more than its share of all rows.
COMMON_KEY_ROWS = 100_000
COMMON_KEYS = 500


def join_common(rows: DataFrame, lookup: DataFrame, on: list[str], size: str | None = None, how: str = "inner",
                least: int | None = None) -> DataFrame:
    """Join a table with one row per key to rows of which many may share a key.

    Rows of common keys stay where they are and get a broadcast copy of their
    lookup rows; only the others are shuffled by key.  As a common key has more
    than 1/``COMMON_KEYS`` of all rows, no more than that many lookup rows are
    broadcast.  ``size`` names a column of ``lookup`` with the number of rows of
    each key, where it is known.  ``rows`` and ``lookup`` are read more than once
    and should be stored tables.  Keys must not be null for an inner join.
    """
    limit = max(COMMON_KEY_ROWS if least is None else least, rows.count() // COMMON_KEYS)
    sizes = lookup if size else rows.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    common = F.broadcast(sizes.where(F.col(size or "_rows") > limit).select(*on))
    few = F.broadcast(lookup.join(common, on, "left_semi"))
    shared = rows.join(common, on, "left_semi").join(few, on, how)
    return shared.unionByName(rows.join(common, on, "left_anti").join(lookup, on, how))
