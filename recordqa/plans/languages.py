"""Language analysis: from raw lines to the distribution of language tags per
facet group, field and tag, with per-group JSON documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.facets import CODE_COLUMNS
from recordqa.operators.languages import (cells_to_long, language_cells_of_records,
                                          language_distribution, language_share_by_dataset,
                                          language_report_json, language_tags,
                                          languages_by_collection)
from recordqa.plans.corpus import Corpus
from recordqa.session import output_dir
from recordqa.sources.files import write_by_group


def coded_tags(corpus: Corpus) -> DataFrame:
    return language_tags(corpus.coded, keep=CODE_COLUMNS)


def language_report(spark: SparkSession, base: str, out: str | None = None,
                    corpus: Corpus | None = None) -> DataFrame:
    """Language distribution per facet group, writing the job's outputs.

    Writes the reject table, the per-record language cells, one JSON document
    per group and one folder per facet and group.
    """
    out = out or output_dir(spark, "languages")
    corpus = corpus or Corpus(spark, base)
    corpus.materialize()
    corpus.rejected.write.parquet(os.path.join(out, "rejected"))
    tags_path = os.path.join(out, "language_tags")
    coded_tags(corpus).write.parquet(tags_path)
    tags = spark.read.parquet(tags_path)
    language_cells_of_records(corpus.coded).write.parquet(
        os.path.join(out, "cells"))
    dist_path = os.path.join(out, "distribution")
    language_distribution(tags).write.parquet(dist_path)
    dist = spark.read.parquet(dist_path)
    # one folder per facet and group, holding that group's JSON document
    write_by_group(language_report_json(dist), os.path.join(out, "by_group"), fmt="text")
    return dist


def language_tags_job(spark: SparkSession, base: str) -> DataFrame:
    return language_tags(Corpus(spark, base).records)


def language_totals_job(spark: SparkSession, base: str) -> DataFrame:
    tags = language_tags(Corpus(spark, base).records)
    return tags.groupBy("field", "tag").agg(F.sum("n").cast("bigint").alias("occurrences"))


def languages_by_collection_job(spark: SparkSession, base: str) -> DataFrame:
    return languages_by_collection(coded_tags(Corpus(spark, base)))


def language_report_json_job(spark: SparkSession, base: str) -> DataFrame:
    return language_report_json(language_distribution(coded_tags(Corpus(spark, base))))


def language_cells_to_long_job(spark: SparkSession, base: str) -> DataFrame:
    """Cells of every line and field, timespan cells marked missing, expanded back."""
    cells = language_cells_of_records(Corpus(spark, base).records).withColumn(
        "cell", F.when(F.col("field").startswith("Timespan/"), F.lit("-1")).otherwise(F.col("cell")))
    return cells_to_long(cells)


def language_share_by_dataset_job(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset, the share of its tagged literals that carry each language tag."""
    return language_share_by_dataset(Corpus(spark, base).coded)
