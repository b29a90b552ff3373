"""Multilinguality analysis: from raw lines to per-group statistics of field
and record multilinguality metrics, plus the per-record feature tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.facets import CODE_COLUMNS
from recordqa.operators.multilinguality import (field_multilinguality, metric_values,
                                                record_multilinguality, tagged_field_share,
                                                wide_field_metrics)
from recordqa.operators.stats import (binned_histogram, facet_histogram, stats_from_histogram)
from recordqa.plans.corpus import Corpus
from recordqa.session import output_dir
from recordqa.sources.files import (read_feature_csv, read_feature_header, write_by_group,
                                    write_feature_csv)

REPORT_COLUMNS = ["facet", "group_id", "field", "count", "mean", "min", "max", "stddev", "median"]


def metric_histogram(corpus: Corpus, facets: list[str] | None = None) -> DataFrame:
    """(facet, group_id, field, value, count) over non-null multilinguality values."""
    return facet_histogram(metric_values(corpus.coded, CODE_COLUMNS), facets)


def metric_statistics(hist: DataFrame) -> DataFrame:
    return stats_from_histogram(hist, integral=False)


def multilinguality_statistics(corpus: Corpus) -> DataFrame:
    return metric_statistics(metric_histogram(corpus)).select(*REPORT_COLUMNS)


def multilinguality_report(spark: SparkSession, base: str, out: str | None = None,
                           corpus: Corpus | None = None) -> DataFrame:
    """Multilinguality statistics with lower medians, writing the job's outputs.

    Writes the reject table, the per-record feature table as CSV (-1 for
    missing values, separate header), statistics with both medians, binned
    histograms and one folder per facet and group.
    """
    out = out or output_dir(spark, "multilinguality")
    corpus = corpus or Corpus(spark, base)
    corpus.materialize()
    corpus.rejected.write.parquet(os.path.join(out, "rejected"))
    write_feature_csv(wide_field_metrics(corpus.coded), os.path.join(out, "features_csv"),
                      os.path.join(out, "features_header"))
    hist_path = os.path.join(out, "histogram")
    metric_histogram(corpus).write.parquet(hist_path)
    hist = spark.read.parquet(hist_path)
    stats_path = os.path.join(out, "statistics")
    metric_statistics(hist).write.parquet(stats_path)
    stats = spark.read.parquet(stats_path)
    binned_histogram(hist).write.parquet(os.path.join(out, "binned_histogram"))
    report = stats.select(*REPORT_COLUMNS)
    write_by_group(report, os.path.join(out, "by_group"))
    return report


def field_multilinguality_job(spark: SparkSession, base: str) -> DataFrame:
    return field_multilinguality(Corpus(spark, base).records)


def record_multilinguality_job(spark: SparkSession, base: str) -> DataFrame:
    return record_multilinguality(Corpus(spark, base).records)


def tagged_field_share_job(spark: SparkSession, base: str) -> DataFrame:
    return tagged_field_share(Corpus(spark, base).records)


def middle_median_job(spark: SparkSession, base: str) -> DataFrame:
    """Per group and metric: count and the median averaging the middle pair."""
    stats = metric_statistics(metric_histogram(Corpus(spark, base)))
    return stats.select("facet", "group_id", "field", "count",
                        F.col("middle_median").alias("median"))


def metric_table_job(spark: SparkSession, base: str) -> DataFrame:
    return metric_table(Corpus(spark, base))


def metric_table(corpus: Corpus) -> DataFrame:
    """Whole-corpus statistics per metric, one column per statistic."""
    hist = metric_histogram(corpus, ["all"])
    stats = metric_statistics(hist)
    return stats.select("field", "count", "mean", "min", "max", "stddev",
                        F.col("median").alias("lower_median"),
                        F.col("middle_median").alias("median"))


def score_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """The twelve record scores over the whole corpus, with the true median."""
    scores = record_multilinguality(Corpus(spark, base).records)
    from recordqa.schema import RECORD_MULTILINGUALITY
    long = scores.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("value"))
        for c in RECORD_MULTILINGUALITY])))
    hist = (long.groupBy("field", "value").agg(F.count(F.lit(1)).alias("count")))
    stats = stats_from_histogram(hist, group=["field"], integral=False)
    return stats.select("field", "count", "mean", "stddev", "min", "max",
                        F.col("middle_median").alias("median"))


def feature_csv_roundtrip(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write field multilinguality as headerless CSV plus header, read it back by position.

    Returns (line_id, column, value) for every metric column, nulls included.
    """
    out = out or output_dir(spark, "multilinguality-csv")
    wide = wide_field_metrics(Corpus(spark, base).records)
    data, header = os.path.join(out, "features"), os.path.join(out, "header")
    write_feature_csv(wide, data, header)
    columns = read_feature_header(spark, header)
    types = {"line_id": "bigint", "record_id": "string"}
    back = read_feature_csv(spark, data, columns, types)
    metrics = [c for c in columns if c not in types]
    return back.select("line_id", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias("value"))
        for c in metrics])))
