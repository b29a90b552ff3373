"""Comparing two versions of a corpus."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.completeness import with_completeness_counts
from recordqa.operators.dimensions import add_codes, dimension_names
from recordqa.operators.normalize import read_records
from recordqa.plans.corpus import Corpus
from recordqa.schema import COMPLETENESS_LABELS
from recordqa.session import output_dir

CHANGES = ["added", "removed", "changed"]


def record_changes(records: DataFrame, old: str, new: str) -> DataFrame:
    """(record_id, dataset_code, change, old_filled, new_filled) for two points in time.

    The version at a time holds each record's latest line from before it; lines
    without a time are older than any other, and the larger line_id wins ties.
    ``records`` have record_id, line_id, loaded_at, dataset_code, digest and
    filled.  Both versions come from one aggregation.  A record that moved to
    another dataset is removed there and added here; ``change`` is null for
    records that stay as they are.
    """
    order = F.struct(F.col("loaded_at").isNotNull(), "loaded_at", "line_id")

    def version(time: str):
        known = F.col("loaded_at").isNull() | (F.col("loaded_at") < F.lit(time).cast("timestamp_ntz"))
        return F.max_by(F.struct("dataset_code", "digest", "filled"), F.when(known, order))

    pairs = records.where("record_id IS NOT NULL").groupBy("record_id").agg(version(old).alias("old"), version(new).alias("new"))
    same = "old.dataset_code = new.dataset_code"
    rows = f"""filter(array(
        CASE WHEN {same} THEN named_struct('dataset_code', new.dataset_code, 'change',
            CASE WHEN old.digest <> new.digest THEN 'changed' END, 'old_filled', old.filled, 'new_filled', new.filled) END,
        CASE WHEN old IS NOT NULL AND NOT coalesce({same}, false) THEN named_struct('dataset_code', old.dataset_code,
            'change', 'removed', 'old_filled', old.filled, 'new_filled', CAST(NULL AS INT)) END,
        CASE WHEN new IS NOT NULL AND NOT coalesce({same}, false) THEN named_struct('dataset_code', new.dataset_code,
            'change', 'added', 'old_filled', CAST(NULL AS INT), 'new_filled', new.filled) END), r -> r IS NOT NULL)"""
    return pairs.select("record_id", F.inline(F.expr(rows)))


def version_summary(changes: DataFrame) -> DataFrame:
    """Per dataset: records and mean completeness of both versions, and how many records differ."""
    def mean(side: str):
        return (F.avg(side) / len(COMPLETENESS_LABELS)).alias(side.replace("filled", "completeness"))

    return changes.groupBy("dataset_code").agg(
        F.count("old_filled").alias("old_records"), F.count("new_filled").alias("new_records"),
        *[F.count_if(F.coalesce(F.col("change") == c, F.lit(False))).alias(c) for c in CHANGES],
        mean("old_filled"), mean("new_filled"))


def version_comparison(spark: SparkSession, base: str, old: str = "2026-01-01 00:00", new: str = "2027-01-01 00:00",
                       out: str | None = None) -> DataFrame:
    """Compare the corpus at two times, per dataset; writes the ids of the records that differ."""
    out = out or output_dir(spark, "version-comparison")
    corpus = Corpus(spark, base)
    lines = corpus.lines.withColumn("digest", F.sha2("line", 256))
    valid = read_records(lines, keep=["loaded_at", "digest"]).where("valid")
    coded = add_codes(dimension_names(valid), corpus.dictionary)
    records = with_completeness_counts(coded).select(
        "record_id", "line_id", "loaded_at", "dataset_code", "digest",
        F.expr("size(filter(field_counts, x -> x > 0))").alias("filled"))
    path = os.path.join(out, "records")
    record_changes(records, old, new).write.parquet(path)
    changes = spark.read.parquet(path)
    changes.where("change IS NOT NULL").select("dataset_code", "change", "record_id").write.parquet(os.path.join(out, "differences"))
    return version_summary(changes)
