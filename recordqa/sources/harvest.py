"""Loading harvest folders: plain and gzip files of JSON lines, with true line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.functions.spans import number_spans, stored
from recordqa.sources.fs import full_path


def load_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """All lines under ``folder`` as record lines: line_id, file, line_no, loaded_at, line.

    ``file`` is the path below the folder without ``.gz``; ``line_no`` counts from
    1 in each file, blank lines too; ``loaded_at`` is when the file was last
    changed.  ``line_id`` is unique, not dense.  CR, LF or both end a line, no
    other separator does, and a byte-order mark at the start of a file is dropped.

    Large plain files are read in blocks by many tasks.  Each numbers its own
    lines, and the line counts of a file's earlier blocks are added afterwards.  A
    gzip file can only be read from its start, so it takes one task.
    """
    root = full_path(spark, folder).rstrip("/") + "/"
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    below = F.substring(path, F.instr(path, root) + len(root), F.length(path))
    lines = spark.read.option("recursiveFileLookup", True).text(folder).select(
        F.monotonically_increasing_id().alias("line_id"), below.alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("loaded_at"), F.col("value").alias("line"))
    rows = stored(lines.withColumn("row", F.col("line_id")), "harvest")
    return number_spans(rows, ["path"], "block", "row", "line_no").select(
        "line_id", F.regexp_replace("path", r"\.gz$", "").alias("file"), "line_no", "loaded_at", "line")
