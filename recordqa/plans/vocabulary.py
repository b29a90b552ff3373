"""Entity and vocabulary jobs: edges, counts, classification, cardinality,
linkage, the vocabulary report with its usage tables, and reachability."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.authorities import entity_equivalence, link_suggestions
from recordqa.operators.entities import (VocabularyRules, classify_ids, disconnected_entities,
                                         entity_edges, unreachable_entities, with_edge_measures)
from recordqa.plans.corpus import Corpus
from recordqa.session import output_dir

EDGE_COLUMNS = ["line_id", "record_id", "provider", "type", "pos", "entity_id"]
REPORT_COLUMNS = ["line_id", "provider", "type", "entity_id", "vocabulary", "cardinality", "linkage"]


def rules_of(corpus: Corpus) -> VocabularyRules:
    return VocabularyRules.from_table(corpus.table("vocab_rules"))


def vocabulary_rows(corpus: Corpus) -> DataFrame:
    """Every edge with vocabulary, detected flag, cardinality and linkage."""
    return with_edge_measures(entity_edges(corpus.coded), rules_of(corpus))


def entity_edges_job(spark: SparkSession, base: str) -> DataFrame:
    return entity_edges(Corpus(spark, base).coded).select(*EDGE_COLUMNS)


def entity_counts_job(spark: SparkSession, base: str) -> DataFrame:
    edges = entity_edges(Corpus(spark, base).coded)
    return edges.groupBy("type", "entity_id").agg(F.count(F.lit(1)).alias("count"))


def classify_vocabulary_job(spark: SparkSession, base: str) -> DataFrame:
    corpus = Corpus(spark, base)
    ids = entity_edges(corpus.coded).select("entity_id").distinct()
    return classify_ids(ids, rules_of(corpus))


def entity_cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    rows = with_edge_measures(entity_edges(Corpus(spark, base).coded))
    return rows.select("line_id", "type", "pos", "entity_id", "cardinality")


def entity_linkage_job(spark: SparkSession, base: str) -> DataFrame:
    rows = with_edge_measures(entity_edges(Corpus(spark, base).coded))
    return rows.select("line_id", "type", "pos", "entity_id", "linkage")


def vocabulary_providers(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(type, vocabulary, providers) and the distinct (type, vocabulary, provider) triples."""
    triples = rows.select("type", "vocabulary", "provider").distinct()
    counts = triples.groupBy("type", "vocabulary").agg(F.count(F.lit(1)).alias("providers"))
    return counts, triples


def usage_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The usage tables of the vocabulary report."""
    distinct_entities = rows.select("type", "vocabulary", "entity_id", "cardinality").distinct()
    return {
        "by_provider": rows.groupBy("type", "vocabulary", "provider").agg(F.count(F.lit(1)).alias("count")),
        "by_entity": rows.groupBy("type", "vocabulary", "entity_id").agg(F.count(F.lit(1)).alias("count")),
        "entities": distinct_entities,
        "entities_without_cardinality": distinct_entities.select("type", "vocabulary", "entity_id"),
        "entities_without_id": distinct_entities.select("type", "vocabulary", "cardinality"),
        "by_linkage": rows.groupBy("type", "vocabulary", "linkage").agg(F.count(F.lit(1)).alias("count")),
        "usage": rows.groupBy("type", "vocabulary").agg(F.count(F.lit(1)).alias("count")),
        "providers": vocabulary_providers(rows)[0],
        "provider_triples": vocabulary_providers(rows)[1],
        "undetected": rows.filter(~F.col("detected")).select("type", "entity_id").distinct(),
    }


def vocabulary_report(spark: SparkSession, base: str, out: str | None = None,
                      corpus: Corpus | None = None) -> DataFrame:
    """Per edge: vocabulary, cardinality and linkage; writes every usage table."""
    out = out or output_dir(spark, "vocabulary")
    corpus = corpus or Corpus(spark, base)
    rows_path = os.path.join(out, "edges")
    vocabulary_rows(corpus).select(*REPORT_COLUMNS, "detected").write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)
    for name, table in usage_tables(rows).items():
        table.write.parquet(os.path.join(out, name))
    return rows.select(*REPORT_COLUMNS)


def _usage_job(name: str):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return usage_tables(vocabulary_rows(Corpus(spark, base)))[name]
    job.__name__ = f"vocabulary_{name}_job"
    job.__doc__ = f"The '{name}' usage table of the vocabulary report."
    return job


vocabulary_by_provider_job = _usage_job("by_provider")
vocabulary_by_entity_job = _usage_job("by_entity")
vocabulary_by_linkage_job = _usage_job("by_linkage")
vocabulary_usage_job = _usage_job("usage")


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def vocabulary_providers_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Providers per type and vocabulary; also writes the distinct triples they are counted from."""
    out = out or output_dir(spark, "vocabulary-providers")
    rows = vocabulary_rows(Corpus(spark, base))
    triples = _written(rows.select("type", "vocabulary", "provider").distinct(), os.path.join(out, "provider_triples"))
    return vocabulary_providers(triples)[0]


def vocabulary_entities_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Distinct entities with their cardinality; also writes the list without cardinality and
    the list without entity id, a row for each row of the full list."""
    out = out or output_dir(spark, "vocabulary-entities")
    rows = vocabulary_rows(Corpus(spark, base))
    entities = _written(rows.select("type", "vocabulary", "entity_id", "cardinality").distinct(), os.path.join(out, "entities"))
    entities.drop("cardinality").write.parquet(os.path.join(out, "entities_without_cardinality"))
    entities.drop("entity_id").write.parquet(os.path.join(out, "entities_without_id"))
    return entities


def enrichment_by_provider_job(spark: SparkSession, base: str) -> DataFrame:
    """Per provider code: edges linked by the provider, by the enrichment only, or by nobody."""
    rows = with_edge_measures(entity_edges(Corpus(spark, base).coded))
    g = rows.groupBy("provider").agg(
        F.count(F.lit(1)).alias("edges"),
        F.count_if(F.col("linkage").isin(1, 3)).alias("provider_linked"),
        F.count_if(F.col("linkage") == 2).alias("enrichment_only"),
        F.count_if(F.col("linkage") == 0).alias("unlinked"))
    return g.withColumn("enrichment_share", F.try_divide(
        F.col("enrichment_only").cast("double"), F.col("edges") - F.col("unlinked")))


def disconnected_entity_report_job(spark: SparkSession, base: str) -> DataFrame:
    return disconnected_entities(Corpus(spark, base).records)


def unreachable_entities_job(spark: SparkSession, base: str) -> DataFrame:
    """Per record, the entities no proxy links to, and whether any link reaches them."""
    return unreachable_entities(Corpus(spark, base).records)


def entity_equivalence_job(spark: SparkSession, base: str) -> DataFrame:
    """Groups of identifiers that records declare to be the same."""
    return entity_equivalence(Corpus(spark, base).records)


def link_suggestions_job(spark: SparkSession, base: str) -> DataFrame:
    """Links for plain texts that equal a label of an entity known anywhere in the corpus."""
    return link_suggestions(Corpus(spark, base).materialize().records)
