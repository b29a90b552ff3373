"""Jobs over the record lines themselves: rejects, canonical records,
dimensions, paths, dialects, partial runs, identifiers and dictionaries.

Each ``*_job(spark, base)`` reads the tables of the corpus folder ``base``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.dictionaries import dictionary_refresh, new_entries, prune_dictionary
from recordqa.operators.dimensions import CODE_COLUMNS
from recordqa.operators.facets import facet_record_counts
from recordqa.operators.paths import convert_dialect, extract_paths
from recordqa.operators.records import duplicate_ids, restrict_records, skip_enrichments
from recordqa.plans.corpus import Corpus
from recordqa.schema import DIMENSIONS
from recordqa.session import output_dir

# Paths listed by the path-extraction job when no others are given.
DEFAULT_PATHS = {
    "title": "$.proxies[*].dcTitle[*]",
    "first_set": "$.sets[0]",
    "provider": "$.aggregations[0].edmProvider[*]",
    "country": "$.aggregatorAggregation.edmCountry[*]",
}


def invalid_lines_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write rejected lines (line_id, file, line_no, reason) to a quarantine table and return it."""
    path = os.path.join(out or output_dir(spark, "rejected-lines"), "rejected")
    rejected = Corpus(spark, base).rejected
    rejected.write.parquet(path)
    return spark.read.schema(rejected.schema).parquet(path)


def normalize_records_job(spark: SparkSession, base: str) -> DataFrame:
    """Canonical records: line_id, record_id, dialect, entities."""
    return Corpus(spark, base).records.select("line_id", "record_id", "dialect", "entities")


def record_dimensions_job(spark: SparkSession, base: str) -> DataFrame:
    """Dimension names and codes of every valid line."""
    return Corpus(spark, base).coded.select("line_id", "record_id", *DIMENSIONS, *CODE_COLUMNS)


def facet_record_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Valid records in every group of the ten facets."""
    return facet_record_counts(Corpus(spark, base).coded)


def extract_paths_job(spark: SparkSession, base: str,
                      paths: dict[str, str] | None = None) -> DataFrame:
    """Values at named JSON paths for every valid line."""
    return extract_paths(Corpus(spark, base).valid, paths or DEFAULT_PATHS)


def convert_dialect_job(spark: SparkSession, base: str) -> DataFrame:
    """Every valid record as prefixed-dialect JSON text."""
    return convert_dialect(Corpus(spark, base).valid)


def skip_enrichments_job(spark: SparkSession, base: str) -> DataFrame:
    """Contextual entities kept after dropping enrichment-only ones."""
    return skip_enrichments(Corpus(spark, base).records)


def restrict_records_job(spark: SparkSession, base: str, id_prefix: str = "",
                         dimension: str = "dataset", block: int = 1,
                         size: int = 1000) -> DataFrame:
    """Valid lines of one id prefix and one block of dimension codes."""
    return restrict_records(Corpus(spark, base).coded, id_prefix, dimension, block, size)


def duplicate_id_check_job(spark: SparkSession, base: str) -> DataFrame:
    """Record ids carried by more than one valid line."""
    return duplicate_ids(Corpus(spark, base).records)


def dictionary_refresh_job(spark: SparkSession, base: str, out: str | None = None,
                           corpus: Corpus | None = None) -> DataFrame:
    """Merge record names into the dictionary and write its three forms.

    Writes the new names, the extended dictionary and the pruned dictionary
    (used entries only) under ``out``.
    """
    out = out or output_dir(spark, "dictionary")
    corpus = corpus or Corpus(spark, base)
    refreshed = dictionary_refresh(corpus.dictionary, corpus.coded)
    path = os.path.join(out, "refreshed")
    refreshed.write.parquet(path)
    refreshed = spark.read.parquet(path)
    new_entries(refreshed).write.parquet(os.path.join(out, "new_names"))
    refreshed.select("dimension", "code", "name").write.parquet(
        os.path.join(out, "extended"))
    prune_dictionary(refreshed).write.parquet(os.path.join(out, "pruned"))
    return refreshed.select("dimension", F.col("code").cast("int"), "name", "is_new", "used")
