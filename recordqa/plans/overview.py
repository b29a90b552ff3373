"""Dashboard and whole-run jobs over one corpus version."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.completeness import with_completeness_counts, with_scores
from recordqa.operators.entities import disconnected_entities
from recordqa.operators.multilinguality import with_record_metrics
from recordqa.plans.corpus import Corpus
from recordqa.session import output_dir


def dataset_quality_overview(corpus: Corpus) -> DataFrame:
    """One row per dataset code: records, rejected lines, mean completeness, mean
    distinct languages and the share of unlinked entities."""
    coded = corpus.materialize().coded
    measured = with_record_metrics(with_scores(with_completeness_counts(coded)))
    reach = disconnected_entities(coded).select("line_id", "entities", "unlinked")
    per_line = measured.select("line_id", "dataset_code", "score_total",
                               "distinct_languages_record").join(reach, "line_id")
    valid = per_line.groupBy("dataset_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.avg("score_total").alias("completeness"),
        F.avg("distinct_languages_record").alias("languages"),
        F.sum("unlinked").alias("_unlinked"), F.sum("entities").alias("_entities"))
    rejected = (corpus.rejected
                .withColumn("dataset_code", F.regexp_extract("file", r"^([0-9]+)/", 1))
                .filter(F.col("dataset_code") != "")
                .groupBy(F.col("dataset_code").cast("int").alias("dataset_code"))
                .agg(F.count(F.lit(1)).alias("rejected")))
    both = valid.join(rejected, "dataset_code", "full")
    return both.select(
        F.col("dataset_code").cast("int"),
        F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.col("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        "completeness", "languages",
        F.try_divide(F.col("_unlinked").cast("double"), F.col("_entities")).alias("unlinked_share"))


def dataset_quality_overview_job(spark: SparkSession, base: str) -> DataFrame:
    return dataset_quality_overview(Corpus(spark, base))


def full_quality_run(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Run every analysis on one corpus version, in sequence, into one folder.

    Order: dictionaries, completeness, patterns, multilinguality, languages,
    vocabularies and the identifier check.  Returns one row per step with the
    number of rows it produced and where it wrote.
    """
    from recordqa.plans import completeness, ingest, languages, multilinguality, patterns, vocabulary
    from recordqa.operators.records import duplicate_ids

    out = out or output_dir(spark, "full-run")
    # one parse of the corpus, shared by every step
    corpus = Corpus(spark, base).materialize()
    steps = [
        ("dictionaries", lambda p: ingest.dictionary_refresh_job(spark, base, p, corpus)),
        ("completeness", lambda p: completeness.completeness_report(spark, base, p, corpus)),
        ("patterns", lambda p: patterns.field_pattern_report(spark, base, p, corpus)),
        ("multilinguality", lambda p: multilinguality.multilinguality_report(spark, base, p, corpus)),
        ("languages", lambda p: languages.language_report(spark, base, p, corpus)),
        ("vocabularies", lambda p: vocabulary.vocabulary_report(spark, base, p, corpus)),
    ]
    done = []
    for name, run in steps:
        path = os.path.join(out, name)
        result = run(path)
        done.append((name, result.count(), path))
    ids_path = os.path.join(out, "duplicate_ids")
    duplicate_ids(corpus.records).write.parquet(ids_path)
    done.append(("duplicate_ids", spark.read.parquet(ids_path).count(), ids_path))
    return spark.createDataFrame(done, "step string, rows bigint, path string")
