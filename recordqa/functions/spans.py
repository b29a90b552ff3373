"""Numbering rows in order without bringing a group into one task.

Rows lie in spans: parts of a file, or the share of a sorted table that one task
holds.  Inside a span the rows have ascending numbers.  Only the first number and
the length of each span are needed to number all rows of a group, so a group may
be as large as the table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordqa.functions.joins import join_lookup
from recordqa.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the shared checkpoint folder and read it back.

    What follows reads the files, so it sees one fixed set of rows, and a lost
    executor costs only its running tasks.
    """
    path = os.path.join(checkpoint_dir(df.sparkSession), "recordqa-tables", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_spans(rows: DataFrame, group: list[str], span: str, row: str, name: str) -> DataFrame:
    """Replace ``span`` and ``row`` by ``name``, the row's place (from 1) in its group.

    ``span`` orders the spans of a group; ``row`` rises by one from row to row in
    a span.  ``rows`` must be a stored table, as it is read twice.
    """
    lengths = rows.groupBy(*group, span).agg(F.min(row).alias("_first"), F.count(F.lit(1)).alias("_length"))
    earlier = Window.partitionBy(*group).orderBy(span).rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.select(*[F.col(c).alias(f"_{c}") for c in [*group, span]],
                            (F.coalesce(F.sum("_length").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in [*group, span]]
    numbered = join_lookup(rows, starts, same)
    return numbered.withColumn(name, F.col(row) + F.col("_shift")).drop(
        span, row, "_shift", *[f"_{c}" for c in [*group, span]])


def ranked(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add each row's rank (from 1) in its group, by ``order``.

    The table is sorted by ranges over all tasks, so one large group is shared by
    several.  Rows that are equal in ``order`` get different ranks.
    """
    keys = [*[F.col(c) for c in group], *order]
    row = F.monotonically_increasing_id()
    placed = df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "*", F.spark_partition_id().alias("_span"), row.alias("_row"))
    return number_spans(stored(placed, name), group, "_span", "_row", name)
