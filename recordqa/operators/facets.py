"""The grouping facets shared by every report.

A facet is a set of dimension keys; its group id is the facet name followed by
the key codes joined by '-' (``cd-7-12``), or ``all``.  Aggregations first
reduce rows at the finest grain (all five codes) and only then fan the reduced
rows out to the facets, so the fan-out works on counts, not on records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordqa.schema import FACETS

CODE_COLUMNS = ["dataset_code", "data_provider_code", "provider_code", "country_code",
                "language_code"]
LEGACY_FACETS = ["all", "c", "d", "cd"]


def facet_list(names: list[str] | None = None) -> list[tuple[str, list[str]]]:
    if names is None:
        return FACETS
    return [f for f in FACETS if f[0] in names]


def facet_groups(names: list[str] | None = None) -> Column:
    """An array of (facet, group_id) structs for a row holding the five codes."""
    parts = []
    for name, keys in facet_list(names):
        gid = F.concat_ws("-", F.lit(name), *[F.col(f"{k}_code").cast("string") for k in keys])
        parts.append(F.struct(F.lit(name).alias("facet"), gid.alias("group_id")))
    return F.array(*parts)


def with_facets(df: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Fan each row out to its group in every facet (adds facet, group_id)."""
    return (df.withColumn("_g", F.explode(facet_groups(names)))
            .withColumn("facet", F.col("_g.facet"))
            .withColumn("group_id", F.col("_g.group_id"))
            .drop("_g"))


def facet_record_counts(coded: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Records per facet group, from rows carrying the five dimension codes."""
    finest = coded.groupBy(*CODE_COLUMNS).agg(F.count(F.lit(1)).alias("records"))
    return (with_facets(finest, names)
            .groupBy("facet", "group_id").agg(F.sum("records").alias("records")))
