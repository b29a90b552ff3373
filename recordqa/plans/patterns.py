"""Field-pattern analysis: from raw lines to pattern counts per facet group,
field counts, clusters and per-provider patterns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.facets import CODE_COLUMNS
from recordqa.operators.patterns import (cluster_patterns, cluster_summary, pattern_counts,
                                         pattern_field_counts, provider_fields,
                                         provider_pattern_counts, with_corpus_share,
                                         with_pattern)
from recordqa.plans.corpus import Corpus
from recordqa.schema import PATTERN_FIELDS
from recordqa.session import output_dir
from recordqa.sources.files import write_by_group


def coded_patterns(corpus: Corpus) -> DataFrame:
    return with_pattern(corpus.coded)


def patterns_of(spark: SparkSession, base: str) -> DataFrame:
    return pattern_counts(coded_patterns(Corpus(spark, base)))


def field_pattern_report(spark: SparkSession, base: str, out: str | None = None,
                         corpus: Corpus | None = None) -> DataFrame:
    """Pattern counts per facet group, writing the narrowed input, field counts,
    clusters and one folder per facet and group."""
    out = out or output_dir(spark, "patterns")
    corpus = corpus or Corpus(spark, base)
    narrowed = coded_patterns(corpus).select(
        *CODE_COLUMNS, *[F.col("pattern_counts")[i].alias(f) for i, f in enumerate(PATTERN_FIELDS)],
        "pattern")
    input_path = os.path.join(out, "pattern_input")
    narrowed.write.parquet(input_path)
    counts_path = os.path.join(out, "patterns")
    pattern_counts(spark.read.parquet(input_path)).write.parquet(counts_path)
    pats = spark.read.parquet(counts_path)
    pattern_field_counts(pats).write.parquet(os.path.join(out, "field_counts"))
    cluster_patterns(pats).write.parquet(os.path.join(out, "clusters"))
    write_by_group(pats, os.path.join(out, "by_group"))
    return pats


def pattern_field_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return pattern_field_counts(patterns_of(spark, base))


def provider_patterns_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Patterns per data provider with their corpus share; writes each provider's fields."""
    out = out or output_dir(spark, "provider-patterns")
    per = provider_pattern_counts(coded_patterns(Corpus(spark, base)))
    path = os.path.join(out, "patterns")
    per.write.parquet(path)
    per = with_corpus_share(spark.read.parquet(path))
    provider_fields(per).write.parquet(os.path.join(out, "fields"))
    return per


def cluster_patterns_job(spark: SparkSession, base: str) -> DataFrame:
    return cluster_patterns(patterns_of(spark, base))


def cluster_summary_job(spark: SparkSession, base: str) -> DataFrame:
    return cluster_summary(cluster_patterns(patterns_of(spark, base)))
