"""Reports published as CSV files in reading order."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.plans.corpus import Corpus
from recordqa.plans.multilinguality import metric_table
from recordqa.plans.patterns import coded_patterns
from recordqa.operators.entities import entity_edges
from recordqa.operators.patterns import pattern_counts
from recordqa.schema import FIELD_METRICS, SIDES
from recordqa.session import output_dir
from recordqa.sources.files import read_ordered_csv, write_ordered_csv


def _position(value: F.Column, names: list[str]) -> F.Column:
    return F.array_position(F.array(*map(F.lit, names)), value)


def metric_order(label: F.Column) -> list[F.Column]:
    """Field metrics by field name, side and metric; scores of whole records last, by label.

    A field's label reads ``side/field/metric``, a record's ``record/score``.
    """
    part = F.split(label, "/")
    whole = F.startswith(label, F.lit("record/"))
    inside = [part[1], _position(part[0], SIDES), _position(F.element_at(part, -1), FIELD_METRICS)]
    return [whole, *[F.when(~whole, key) for key in inside], label]


def reports(corpus: Corpus) -> dict[str, tuple[DataFrame, list[str], list[F.Column]]]:
    """Each report with its label columns and its order; text goes by code point."""
    entities = entity_edges(corpus.coded).groupBy("type", "entity_id").agg(F.count(F.lit(1)).alias("count"))
    return {
        "patterns": (pattern_counts(coded_patterns(corpus)), ["facet", "group_id", "pattern"],
                     [F.col("facet"), F.col("group_id"), -F.col("count"), F.col("pattern")]),
        "entities": (entities, ["type", "entity_id"], [F.col("type"), -F.col("count"), F.col("entity_id")]),
        "multilinguality": (metric_table(corpus), ["field"], metric_order(F.col("field"))),
    }


def ordered_reports(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the pattern, entity and multilinguality reports, each as one CSV file with a header.

    Returns the files read back: report, line_no, labels and count of every line.
    """
    out = out or output_dir(spark, "ordered-reports")
    parts = []
    for name, (report, labels, order) in reports(Corpus(spark, base).materialize()).items():
        path = write_ordered_csv(report, os.path.join(out, name), order)
        parts.append(read_ordered_csv(spark, path, report.schema).select(
            F.lit(name).alias("report"), "line_no", F.array(*[F.col(c).cast("string") for c in labels]).alias("labels"),
            F.col("count").cast("bigint").alias("count")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
