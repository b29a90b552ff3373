"""Uniqueness jobs: value rarity, term weights and their merged report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordqa.functions.spans import stored
from recordqa.operators.uniqueness import (field_values, term_weights, uniqueness_report,
                                           uniqueness_totals, value_uniqueness)
from recordqa.plans.corpus import Corpus
from recordqa.session import output_dir


def stored_values(spark: SparkSession, base: str) -> DataFrame:
    """Values of the scored fields, parsed once and written for the steps that follow."""
    return stored(field_values(Corpus(spark, base).records), "field-values")


def value_uniqueness_job(spark: SparkSession, base: str) -> DataFrame:
    return value_uniqueness(stored_values(spark, base))


def uniqueness_totals_job(spark: SparkSession, base: str) -> DataFrame:
    return uniqueness_totals(field_values(Corpus(spark, base).records))


def term_weights_job(spark: SparkSession, base: str) -> DataFrame:
    return term_weights(field_values(Corpus(spark, base).records))


def uniqueness_report_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Value scores merged with term-weight scores per line; writes the corpus
    totals and the feature table with the six term scores appended."""
    out = out or output_dir(spark, "uniqueness")
    corpus = Corpus(spark, base).materialize()
    values_path = os.path.join(out, "values")
    field_values(corpus.records).write.parquet(values_path)
    values = spark.read.parquet(values_path)
    uniqueness_totals(values).write.parquet(os.path.join(out, "totals"))
    report = uniqueness_report(corpus.records.select("line_id", "record_id"),
                               value_uniqueness(values), term_weights(values))
    path = os.path.join(out, "report")
    report.write.parquet(path)
    report = spark.read.parquet(path)
    return report
