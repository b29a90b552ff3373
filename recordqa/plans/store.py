"""Object-store jobs: export of resolved records, unresolved references and
expanded language maps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from recordqa.session import output_dir
from recordqa.sources.store import expand_language_maps, resolve_documents, unresolved_references
from recordqa.sources.tables import read_table


def record_export(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Resolve store documents into full records and write them as JSON lines.

    Documents whose resolution yields no JSON are dropped, not fatal.
    """
    out = out or output_dir(spark, "record-export")
    docs = resolve_documents(read_table(spark, base, "store_documents"),
                             read_table(spark, base, "store_entities"))
    path = os.path.join(out, "resolved")
    docs.write.parquet(path)
    docs = spark.read.parquet(path)
    docs.select("line").write.text(os.path.join(out, "jsonl"))
    return docs


def unresolved_references_job(spark: SparkSession, base: str) -> DataFrame:
    return unresolved_references(read_table(spark, base, "store_documents"),
                                 read_table(spark, base, "store_entities"))


def expand_language_maps_job(spark: SparkSession, base: str) -> DataFrame:
    return expand_language_maps(read_table(spark, base, "store_entities"))
