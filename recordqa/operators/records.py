"""Record-level selections: enrichment skipping, partial runs, duplicate ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.sql import first_entity, link_targets, lit, trim_ws
from recordqa.schema import CONTEXTUAL_TYPES, LINKABLE_FIELDS


def skip_enrichments(records: DataFrame) -> DataFrame:
    """Contextual entities that survive dropping enrichment-only links.

    Entities the enriched proxy links to and the provider proxy does not are
    dropped; all others stay, unlinked ones included.
    """
    ctx = ", ".join(lit(t) for t in CONTEXTUAL_TYPES)
    keep = (f"filter(entities, e -> e.type IN ({ctx}) AND NOT ("
            f"coalesce(array_contains(_el, {trim_ws('e.about')}), false) AND "
            f"NOT coalesce(array_contains(_pl, {trim_ws('e.about')}), false)))")
    return (records
            .withColumn("_pp", F.expr(first_entity("Proxy", "provider")))
            .withColumn("_ep", F.expr(first_entity("Proxy", "enriched")))
            .withColumn("_pl", F.expr(link_targets("_pp", LINKABLE_FIELDS)))
            .withColumn("_el", F.expr(link_targets("_ep", LINKABLE_FIELDS)))
            .select("line_id", F.inline(F.expr(
                f"transform({keep}, e -> named_struct('type', e.type, 'pos', e.pos, 'about', e.about))"))))


def restrict_records(coded: DataFrame, id_prefix: str, dimension: str, block: int,
                     size: int) -> DataFrame:
    """Records whose id starts with ``id_prefix`` and whose code for ``dimension``
    lies in block ``block`` of ``size`` codes (block*size+1 .. (block+1)*size)."""
    code = F.col(f"{dimension}_code")
    return (coded.filter(F.col("record_id").startswith(id_prefix)
                         & code.between(block * size + 1, (block + 1) * size))
            .select("line_id", "record_id", code.alias("code")))


def duplicate_ids(records: DataFrame) -> DataFrame:
    """Record ids carried by two or more valid lines, with the line count."""
    return (records.filter(F.col("record_id").isNotNull())
            .groupBy("record_id").agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 1))
