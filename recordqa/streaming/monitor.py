"""Figures of a running harvest: per dataset and day, lines, rejects and completeness.

Each batch is reduced to one row per dataset and day it touches, which is added to
the stored table of daily figures.  Lines count for the day they were loaded,
however late they come, so no watermark ever drops one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.completeness import with_completeness_counts
from recordqa.operators.normalize import read_records
from recordqa.schema import COMPLETENESS_LABELS
from recordqa.session import output_dir, prepare
from recordqa.streaming.batch_table import BatchTable
from recordqa.streaming.ingest import read_line_stream

FIGURES_SCHEMA = "dataset string, day date, lines bigint, rejected bigint, filled bigint"
KEY = ["dataset", "day"]


def daily_figures(lines: DataFrame) -> DataFrame:
    """(dataset, day, lines, rejected, filled): ``filled`` sums the completeness fields that valid lines have."""
    records = read_records(lines, keep=["file", "loaded_at"])
    filled = F.expr("size(filter(field_counts, x -> x > 0))")
    return with_completeness_counts(records).groupBy(
        F.substring_index("file", "/", 1).alias("dataset"), F.col("loaded_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("valid")).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("valid"), filled)), F.lit(0)).cast("bigint").alias("filled"))


def _added(figures: DataFrame) -> DataFrame:
    return figures.groupBy(*KEY).agg(*[F.sum(c).alias(c) for c in ("lines", "rejected", "filled")])


def _figures(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, os.path.join(out, "daily"), FIGURES_SCHEMA, KEY, buckets=8)


def run_monitor(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None,
                available_now: bool = True) -> None:
    """Run (or resume) the monitor; with ``available_now`` it stops when the source is drained."""
    prepare(spark)
    table = _figures(spark, out)
    query = (read_line_stream(spark, source, files_per_trigger).writeStream
             .foreachBatch(lambda batch, number: table.merge(daily_figures(batch), number, _added))
             .option("checkpointLocation", os.path.join(out, "checkpoint"))
             .trigger(**({"availableNow": True} if available_now else {"processingTime": "30 seconds"})).start())
    if available_now:
        query.awaitTermination()


def monitor_table(spark: SparkSession, out: str) -> DataFrame:
    """(dataset, day, lines, rejected, completeness) as of the last finished batch.

    ``completeness`` is the mean share of completeness fields that valid lines
    fill, null on days without one.
    """
    slots = (F.col("lines") - F.col("rejected")) * len(COMPLETENESS_LABELS)
    return _figures(spark, out).read().select(
        *KEY, "lines", "rejected", F.try_divide(F.col("filled").cast("double"), slots).alias("completeness"))


def harvest_monitor(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream the corpus folder's record lines through the monitor and return the daily figures."""
    out = out or output_dir(spark, "harvest-monitor")
    run_monitor(spark, os.path.join(base, "record_lines[.]parquet"), out)
    return monitor_table(spark, out)
