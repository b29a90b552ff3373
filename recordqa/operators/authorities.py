"""Contextual entities across records: which identifiers mean the same thing, and
which plain texts name a known entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.joins import join_common
from recordqa.functions.plan import compute_once
from recordqa.functions.spans import stored
from recordqa.functions.sql import first_entity, lit, str_array, trim_ws
from recordqa.operators.components import connected_components
from recordqa.schema import CONTEXTUAL_TYPES

SAME_FIELDS = ["owl:sameAs", "skos:exactMatch"]
LABEL_FIELDS = ["skos:prefLabel", "skos:altLabel"]

# Proxy fields whose plain texts may name an entity, by the entity's type.
NAMING_FIELDS = {
    "Agent": ["dc:creator", "dc:contributor", "dc:publisher"],
    "Concept": ["dc:subject", "dc:type"],
    "Place": ["dcterms:spatial", "dc:coverage"],
    "Timespan": ["dcterms:temporal", "dc:date"],
}


def entity_occurrences(records: DataFrame, fields: list[str], values: str) -> DataFrame:
    """line_id, type, entity_id and ``found``, one row per occurrence of an entity with an id.

    ``found`` lists what the expression ``values`` gives for each instance ``i``
    of the fields, without nulls.
    """
    types = str_array(CONTEXTUAL_TYPES)
    instances = f"flatten(transform({str_array(fields)}, f -> coalesce(e.fields[f], array())))"
    entities = (f"transform(filter(entities, e -> array_contains({types}, e.type)), e -> named_struct("
                f"'type', e.type, 'entity_id', {trim_ws('e.about')}, "
                f"'found', filter(transform({instances}, i -> {values}), v -> v IS NOT NULL)))")
    return (compute_once(records, {"_entities": entities}, keep=["line_id"])
            .select("line_id", F.inline("_entities")).where("entity_id <> ''"))


def entity_equivalence(records: DataFrame) -> DataFrame:
    """(entity_id, group_id, group_size, embedded) for ids declared to be the same.

    An entity's id is joined with the target of each ``owl:sameAs`` and
    ``skos:exactMatch``, and groups follow such joins across all records.  A group
    is named by its first id in code-point order.  ``embedded`` tells whether some
    record embeds the entity itself.
    """
    target = trim_ws("coalesce(i.resource, i.value)")
    found = entity_occurrences(records, SAME_FIELDS, f"nullif({target}, '')")
    known = stored(found.select("entity_id", F.explode_outer("found").alias("other")).distinct(), "same")
    groups = stored(connected_components(known), "groups")
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    embedded = known.select(F.col("entity_id").alias("node"), F.lit(True).alias("embedded")).distinct()
    return groups.join(sizes, "component").join(embedded, "node", "left").select(
        F.col("node").alias("entity_id"), F.col("component").alias("group_id"), "group_size",
        F.coalesce("embedded", F.lit(False)).alias("embedded"))


def label_index(records: DataFrame) -> DataFrame:
    """(type, label, entity_id, candidates): the entity that a label most likely means.

    Labels are preferred and alternative labels, trimmed and in lower case.  Of
    the ``candidates`` that carry a label, the one embedded most often is named;
    of equally frequent ones the first in code-point order.
    """
    found = stored(entity_occurrences(records, LABEL_FIELDS, f"nullif(lower({trim_ws('i.value')}), '')"), "labels")
    counts = found.groupBy("type", "entity_id").agg(F.count(F.lit(1)).alias("count"))
    labels = found.select("type", "entity_id", F.explode("found").alias("label")).distinct()
    return labels.join(counts, ["type", "entity_id"]).groupBy("type", "label").agg(
        F.min_by("entity_id", F.struct(-F.col("count"), "entity_id")).alias("entity_id"),
        F.count(F.lit(1)).alias("candidates"))


def link_suggestions(records: DataFrame) -> DataFrame:
    """(line_id, field, value, entity_id, candidates): plain texts that equal a known label.

    Each distinct text of a naming field of the provider's proxy is looked up
    among the labels of all entities of the field's type, whatever record embeds
    them.  Texts without a match have no row.
    """
    parts = [f"named_struct('type', {lit(t)}, 'field', {lit(f)}, 'values', array_distinct(filter(transform("
             f"coalesce(_proxy.fields[{lit(f)}], array()), i -> i.value), v -> v IS NOT NULL)))"
             for t, fields in NAMING_FIELDS.items() for f in fields]
    texts = (compute_once(records, {"_proxy": first_entity("Proxy", "provider")}, keep=["line_id"])
             .select("line_id", F.inline(F.expr(f"array({', '.join(parts)})")))
             .select("line_id", "type", "field", F.explode("values").alias("value"))
             .withColumn("label", F.expr(f"lower({trim_ws('value')})")).where("label <> ''"))
    matched = join_common(stored(texts, "texts"), stored(label_index(records), "label-index"), ["type", "label"])
    return matched.select("line_id", "field", "value", "entity_id", "candidates")
