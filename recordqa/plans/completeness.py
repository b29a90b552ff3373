"""Completeness analysis: from raw record lines to per-group field statistics.

For every facet group and every side-cardinality field (provider or enriched
side, proxy or linked entity field), how many records fill the field and with
how many instances: count, sum, mean, min, max, sample deviation and the
lower median.  Only counts above 0 enter, so a field nobody fills has no row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.functions.spans import stored
from recordqa.operators.completeness import RECORD_MARKER, catalog_label, positive_side_counts
from recordqa.operators.facets import CODE_COLUMNS, facet_record_counts
from recordqa.operators.stats import (binned_histogram, cumulative_histogram, facet_histogram,
                                      stats_from_histogram, with_zero_rows)
from recordqa.plans.corpus import Corpus
from recordqa.schema import FIELD_CATALOG
from recordqa.session import output_dir

REPORT_COLUMNS = ["facet", "group_id", "field", "count", "sum", "mean", "min", "max",
                  "stddev", "median"]


def positive_counts_long(corpus: Corpus) -> DataFrame:
    """(line_id, codes..., idx, value) for each side-cardinality count above 0."""
    return positive_side_counts(corpus.coded, ["line_id", *CODE_COLUMNS])


def positive_histogram(corpus: Corpus, facets=None) -> DataFrame:
    """(facet, group_id, field index, value, count) over positive counts."""
    return facet_histogram(positive_counts_long(corpus), facets, field_col="idx")


def histogram_from_features(features: DataFrame, facets=None) -> DataFrame:
    """The positive-count histogram from a written wide feature table (5 codes,
    224 counts), without measuring the records again."""
    counts = F.array(*[F.col(f"`{f}`") for f in FIELD_CATALOG])
    long = features.select(*CODE_COLUMNS, F.inline(F.filter(
        F.transform(counts, lambda c, i: F.struct(i.alias("idx"), c.alias("value"))),
        lambda x: x["value"] > 0)))
    return facet_histogram(long, facets, field_col="idx")


def report_from_histogram(hist: DataFrame) -> DataFrame:
    stats = stats_from_histogram(hist)
    return (stats.withColumn("field", catalog_label("field"))
            .select(*REPORT_COLUMNS))


def completeness_statistics(corpus: Corpus) -> DataFrame:
    """The statistics report (facet, group_id, field, count, sum, mean, min, max,
    stddev, median) over positive side-cardinality counts."""
    return report_from_histogram(positive_histogram(corpus))


def value_histogram(corpus: Corpus) -> DataFrame:
    """Per facet group, field and count value: records with that value, zeros included.

    Group sizes come from one marker row per record in the same aggregation.
    Its result is stored, as group sizes and counts are both taken from it: so
    the records are measured once.
    """
    long = positive_side_counts(corpus.coded, CODE_COLUMNS, marker=True)
    hist = stored(facet_histogram(long, field_col="idx"), "value-histogram")
    groups = (hist.filter(F.col("field") == RECORD_MARKER)
              .select("facet", "group_id", F.col("count").alias("records")))
    pos = hist.filter(F.col("field") != RECORD_MARKER).withColumn("field", catalog_label("field"))
    return with_zero_rows(pos, groups, FIELD_CATALOG)


def completeness_report(spark: SparkSession, base: str, out: str | None = None,
                        corpus: Corpus | None = None) -> DataFrame:
    """Main completeness analysis from raw lines to report, writing its outputs.

    Writes under ``out`` (a new folder in the shared checkpoint folder by
    default): the reject table, the per-record side-cardinality features
    without record id, the report as one CSV file, value and binned
    histograms, and one folder per facet and group.
    """
    from recordqa.sources.files import write_by_group, write_report_csv, write_side_features

    out = out or output_dir(spark, "completeness")
    corpus = corpus or Corpus(spark, base)
    corpus.materialize()
    corpus.rejected.write.parquet(os.path.join(out, "rejected"))
    features_path = os.path.join(out, "features")
    write_side_features(corpus.coded, features_path)
    hist = histogram_from_features(spark.read.parquet(features_path))
    hist_path = os.path.join(out, "positive_histogram")
    hist.write.parquet(hist_path)
    hist = spark.read.parquet(hist_path)
    report = report_from_histogram(hist)
    report_path = os.path.join(out, "report")
    report.write.parquet(report_path)
    report = spark.read.parquet(report_path)
    write_report_csv(report, os.path.join(out, "report_csv"))
    labelled = hist.withColumn("field", catalog_label("field"))
    groups = facet_record_counts(corpus.coded)
    full_hist = with_zero_rows(labelled, groups, FIELD_CATALOG)
    full_hist.write.parquet(os.path.join(out, "value_histogram"))
    binned_histogram(spark.read.parquet(os.path.join(out, "value_histogram"))).write.mode(
        "overwrite").parquet(os.path.join(out, "binned_histogram"))
    write_by_group(report, os.path.join(out, "by_group"))
    return report


def completeness_statistics_job(spark: SparkSession, base: str) -> DataFrame:
    return completeness_statistics(Corpus(spark, base))


def value_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return value_histogram(Corpus(spark, base)).select(
        "facet", "group_id", "field", F.col("value").cast("bigint"), F.col("count").cast("bigint"))


def binned_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return binned_histogram(value_histogram(Corpus(spark, base)))


def cumulative_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return cumulative_histogram(value_histogram(Corpus(spark, base))).select(
        "facet", "group_id", "field", F.col("value").cast("bigint"),
        F.col("count").cast("bigint"), F.col("start").cast("bigint"),
        F.col("end").cast("bigint"))
