"""Records held in an object store: documents referring to entity rows.

Resolution explodes every reference with its position, joins it to the
entity rows on (collection, id) and folds the results back per document, so
the work is one join and one grouping whatever the document sizes.  Entities that
very many documents refer to are sent to the references instead of gathering
those in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordqa.functions.joins import join_common
from recordqa.functions.spans import stored

STORE_COLLECTIONS = ["ProvidedCHO", "Proxy", "Aggregation", "AggregatorAggregation", "Agent",
                     "Concept", "Place", "Timespan", "WebResource"]
REFERENCE_COLUMNS = ["provided_chos", "proxies", "aggregations", "aggregator_aggregation",
                     "agents", "concepts", "places", "timespans"]


def unique_entities(entities: DataFrame) -> DataFrame:
    """Entity rows with exact copies counted once (rows equal in id are copies)."""
    return entities.dropDuplicates(["id"])


def _reference_of(list_name: str):
    def build(r, i):
        return F.struct(F.lit(list_name).alias("list"), i.alias("pos"),
                        r["collection"].alias("collection"), r["id"].alias("id"))
    return build


def references(documents: DataFrame) -> DataFrame:
    """(owner, list, pos, collection, id) for every reference of every document."""
    parts = [F.transform(F.coalesce(F.col(c), F.array()), _reference_of(c)) for c in REFERENCE_COLUMNS]
    return documents.select(F.col("about").alias("owner"), F.inline(F.concat(*parts)))


def web_resource_references(entities: DataFrame) -> DataFrame:
    """(owner, list, pos, collection, id) for the web resources of aggregation rows."""
    aggs = unique_entities(entities).filter(F.col("collection") == "Aggregation")
    return aggs.select(F.col("id").alias("owner"), F.inline(F.transform(
        F.coalesce(F.col("web_resources"), F.array()), _reference_of("web_resources"))))


def unresolved_references(documents: DataFrame, entities: DataFrame) -> DataFrame:
    """References whose collection is unknown or whose (collection, id) has no entity row."""
    refs = stored(references(documents).unionByName(web_resource_references(entities)), "references")
    known = stored(unique_entities(entities).select("collection", "id").withColumn("_found", F.lit(True)), "known-ids")
    joined = join_common(refs, known, ["collection", "id"], how="left")
    reason = (F.when(~F.col("collection").isin(STORE_COLLECTIONS) | F.col("collection").isNull(),
                     "unknown_collection")
              .when(F.col("_found").isNull(), "missing_id"))
    return (joined.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("owner", "list", F.col("pos").cast("int"), "collection", "id", "reason"))


# Sort an array of structs by their ``pos`` field (variant payloads are not orderable).
BY_POS = ("array_sort({}, (a, b) -> CASE WHEN a.pos < b.pos THEN -1 "
          "WHEN a.pos > b.pos THEN 1 ELSE 0 END)")


def _entity_object(with_web: bool) -> str:
    """SQL building an entity as a variant object: about plus language-map fields."""
    about = "map('about', CAST(about AS VARIANT))"
    base = (f"CASE WHEN fields IS NULL OR clash THEN {about} ELSE map_concat({about}, "
            f"transform_values(fields, (k, v) -> to_variant_object(v))) END")
    if with_web:
        base = (f"CASE WHEN size(_web) > 0 AND NOT clash THEN map_concat({base}, map('web_resources', "
                f"to_variant_object(transform({BY_POS.format('_web')}, w -> w.obj)))) ELSE {base} END")
    return f"to_variant_object({base})"


def resolved_entities(entities: DataFrame) -> DataFrame:
    """(collection, id, obj, clash) with aggregation rows carrying resolved web resources.

    ``clash`` marks entities that no JSON object can hold, because a field has the
    name of the id or of the web resources; so do aggregations with such a resource.
    """
    def keys(*names: str) -> Column:
        return F.coalesce(F.arrays_overlap(F.map_keys("fields"), F.array(*map(F.lit, names))), F.lit(False))

    ents = unique_entities(entities)
    plain = ents.where("collection <> 'Aggregation'").withColumn("clash", keys("about")).select(
        "collection", "id", F.expr(_entity_object(False)).alias("obj"), "clash")
    web = web_resource_references(entities)
    found = plain.where(F.col("collection").isin(STORE_COLLECTIONS)).unionByName(
        ents.where("collection = 'Aggregation'").withColumn("clash", keys("about")).select(
            "collection", "id", F.expr(_entity_object(False)).alias("obj"), "clash"))
    web_resolved = (join_common(stored(web, "web-references"), stored(found, "plain-entities"), ["collection", "id"], how="left")
                    .groupBy("owner").agg(F.collect_list(F.struct("pos", "obj")).alias("_web"),
                                          F.coalesce(F.bool_or("clash"), F.lit(False)).alias("_web_clash")))
    own = keys("about") | (keys("web_resources") & (F.size("_web") > 0))
    aggs = (ents.filter(F.col("collection") == "Aggregation")
            .join(web_resolved, ents["id"] == web_resolved["owner"], "left")
            .withColumn("_web", F.coalesce(F.col("_web"), F.array()))
            .withColumn("clash", own | F.coalesce("_web_clash", F.lit(False)))
            .select("collection", "id", F.expr(_entity_object(True)).alias("obj"), "clash"))
    return plain.unionByName(aggs)


def resolve_documents(documents: DataFrame, entities: DataFrame) -> DataFrame:
    """(identifier, line): each document with its references replaced by entity objects.

    A reference to an unknown collection or a missing id becomes JSON null;
    null or empty reference lists leave their key out.  Documents that refer to an
    entity with clashing names cannot be written as JSON and are left out.
    """
    refs = stored(references(documents), "references")
    objs = stored(resolved_entities(entities).filter(F.col("collection").isin(STORE_COLLECTIONS)), "entities")
    per_doc = join_common(refs, objs, ["collection", "id"], how="left").groupBy("owner").agg(
        F.collect_list(F.struct("list", "pos", "obj")).alias("_refs"), F.bool_or("clash").alias("_clash"))
    docs = (documents.select("about", "sets").join(per_doc, documents["about"] == per_doc["owner"], "left")
            .where(~F.coalesce("_clash", F.lit(False))))
    pairs = ["'identifier'", "CAST(about AS VARIANT)", "'sets'",
             "CASE WHEN sets IS NOT NULL THEN to_variant_object(sets) END"]
    for c in REFERENCE_COLUMNS:
        items = BY_POS.format(f"filter(coalesce(_refs, array()), r -> r.list = '{c}')")
        pairs += [f"'{c}'", f"CASE WHEN size({items}) > 0 THEN to_variant_object("
                            f"transform({items}, r -> r.obj)) END"]
    top = f"map_filter(map({', '.join(pairs)}), (k, v) -> v IS NOT NULL)"
    return (docs.select(F.col("about").alias("identifier"),
                        F.expr(f"to_json(to_variant_object({top}))").alias("line"))
            .filter(F.col("line").isNotNull()))


def expand_language_maps(entities: DataFrame) -> DataFrame:
    """(id, collection, field, instances): language maps as (value, lang) lists.

    Languages in code-point order, values in stored order, ``def`` untagged;
    fields with no value give no row.
    """
    ents = unique_entities(entities).filter(F.col("fields").isNotNull())
    inst = ("flatten(transform(array_sort(map_entries(v)), e -> transform(e.value, "
            "x -> named_struct('value', x, 'lang', CASE WHEN e.key = 'def' THEN NULL ELSE e.key END))))")
    return (ents.select("id", "collection", F.explode("fields").alias("field", "v"))
            .select("id", "collection", "field", F.expr(inst).alias("instances"))
            .filter(F.size("instances") > 0))
