"""Incremental ingest of record lines with Structured Streaming.

Two streaming queries read the same line source with a declared schema:

* the reject query appends invalid lines to a quarantine table (file sink,
  exactly once through its own commit log);
* the upsert query merges each batch's latest versions into the records table,
  which holds one line per record id and lies in buckets, so that a batch reads
  and writes only the buckets it changes.

"Latest" orders by ``loaded_at`` (null before any time), then ``line_id``, so a
late line never replaces a newer version whichever batch it arrives in.  Both
queries keep their progress in checkpoints, so stopping and restarting resumes
without loss or repetition.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordqa.operators.normalize import dataset_name_expr, record_id_expr
from recordqa.session import output_dir, prepare
from recordqa.sources.lines import parse_lines, rejected_lines, valid_lines
from recordqa.streaming.batch_table import BatchTable

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("line", T.StringType()),
])
RECORD_SCHEMA = "record_id string, line_id bigint, loaded_at timestamp_ntz, dataset string, line string"


def read_line_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """A stream of record lines from Parquet files under ``source`` (a folder or glob).

    A batch takes all files that have arrived unless ``files_per_trigger`` limits it.
    """
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def latest(versions: DataFrame) -> DataFrame:
    """Per record id, the version with the latest (loaded_at, line_id)."""
    order = F.struct(F.col("loaded_at").isNotNull(), "loaded_at", "line_id")
    columns = [c for c in versions.columns if c != "record_id"]
    return versions.groupBy("record_id").agg(F.max_by(F.struct(*columns), order).alias("v")).select("record_id", "v.*")


def record_versions(lines: DataFrame) -> DataFrame:
    """record_id, line_id, loaded_at, dataset and line of every valid line that has a record id."""
    return valid_lines(parse_lines(lines)).select(
        F.expr(record_id_expr()).alias("record_id"), "line_id", "loaded_at",
        F.expr(dataset_name_expr()).alias("dataset"), "line").where("record_id IS NOT NULL")


def _records(spark: SparkSession, out: str) -> BatchTable:
    return BatchTable(spark, os.path.join(out, "records"), RECORD_SCHEMA, ["record_id"])


def run_ingest(spark: SparkSession, source: str, out: str, files_per_trigger: int | None = None,
               available_now: bool = True) -> None:
    """Run (or resume) both streaming queries until the source is drained.

    With ``available_now`` the queries process everything present and stop;
    otherwise they keep running until stopped.  Calling this again with the
    same ``out`` resumes from the checkpoints.
    """
    prepare(spark)
    lines = read_line_stream(spark, source, files_per_trigger)
    trigger = {"availableNow": True} if available_now else {"processingTime": "30 seconds"}
    rejects = (rejected_lines(parse_lines(lines)).writeStream
               .format("parquet").outputMode("append")
               .option("path", os.path.join(out, "rejected"))
               .option("checkpointLocation", os.path.join(out, "checkpoints", "rejected"))
               .trigger(**trigger).start())
    records = _records(spark, out)
    upserts = (lines.writeStream
               .foreachBatch(lambda batch, number: records.merge(latest(record_versions(batch)), number, latest))
               .option("checkpointLocation", os.path.join(out, "checkpoints", "records"))
               .trigger(**trigger).start())
    if available_now:
        rejects.awaitTermination()
        upserts.awaitTermination()


def records_table(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every record."""
    return _records(spark, out).read()


def incremental_record_ingest(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Stream the corpus folder's record lines through the ingest and return the
    records table."""
    out = out or output_dir(spark, "ingest")
    source = os.path.join(base, "record_lines[.]parquet")
    run_ingest(spark, source, out)
    return records_table(spark, out)
