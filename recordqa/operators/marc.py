"""Completeness of library (MARC) records given as JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.sql import lit
from recordqa.schema import MARC_FIELDS

CONTROL = "array<struct<tag:string,content:string>>"
DATA = "array<struct<tag:string,ind1:string,ind2:string,subfield:array<struct<code:string,content:string>>>>"


def marc_counts_expr(fields: list[str] = MARC_FIELDS) -> str:
    """Occurrences of each listed field: control tags, or tag$code subfields."""
    parts = []
    for f in fields:
        if "$" in f:
            tag, code = f.split("$", 1)
            parts.append(f"CAST(aggregate(filter(_df, d -> d.tag = {lit(tag)}), 0, (a, d) -> a + "
                         f"size(filter(coalesce(d.subfield, array()), s -> s.code = {lit(code)}))) AS BIGINT)")
        else:
            parts.append(f"CAST(size(filter(_cf, c -> c.tag = {lit(f)})) AS BIGINT)")
    return "array(" + ", ".join(parts) + ")"


def marc_completeness(valid: DataFrame, fields: list[str] = MARC_FIELDS) -> DataFrame:
    """(line_id, record_id, completeness, counts) for parsed MARC lines (``doc``)."""
    return (valid
            .withColumn("_cf", F.expr(f"coalesce(try_variant_get(doc, '$.controlfield', '{CONTROL}'), array())"))
            .withColumn("_df", F.expr(f"coalesce(try_variant_get(doc, '$.datafield', '{DATA}'), array())"))
            .withColumn("counts", F.expr(marc_counts_expr(fields)))
            .select("line_id",
                    F.expr("try_element_at(filter(_cf, c -> c.tag = '001'), 1).content").alias("record_id"),
                    (F.expr("size(filter(counts, c -> c > 0))") / F.lit(float(len(fields))))
                    .alias("completeness"),
                    "counts"))
