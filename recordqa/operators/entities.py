"""Contextual entities embedded in records: edges, vocabularies, field
cardinalities, linkage and reachability.

Everything an edge needs (its vocabulary, its counts, who links to it) is
computed inside the record that embeds it, so the per-edge tables are plain
projections with no join or shuffle; only the usage tables aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.joins import join_lookup
from recordqa.functions.plan import compute_once
from recordqa.functions.sql import field_size_dynamic, first_entity, lit, str_array, trim_ws
from recordqa.schema import CONTEXTUAL_TYPES, ENTITY_FIELDS, LINKABLE_FIELDS


class VocabularyRules:
    """Vocabulary detection rules: a table of exact names (entity_name, label), ordered
    rewrites and protected prefixes."""

    def __init__(self, names: DataFrame, rewrites: list[tuple[str, str]], protect: list[str]):
        self.names = names
        self.rewrites = rewrites
        self.protect = protect

    @classmethod
    def from_table(cls, rules: DataFrame) -> "VocabularyRules":
        """Load rules from a (rule_no, kind, pattern, replacement) table.

        Rewrites and protected prefixes, a few dozen hand-written rules, become
        one expression.  Exact names may be many, so they stay a table; of
        repeated names the first rule counts.
        """
        names = rules.filter("kind = 'name'").groupBy(F.col("pattern").alias("entity_name")).agg(
            F.min_by("replacement", "rule_no").alias("label"))
        rewrites, protect = [], []
        for r in rules.filter("kind IN ('rewrite', 'protect')").orderBy("rule_no").collect():
            if r["kind"] == "rewrite":
                rewrites.append((r["pattern"], r["replacement"]))
            else:
                protect.append(r["pattern"])
        return cls(names, rewrites, protect)

    def add_vocabulary(self, df: DataFrame) -> DataFrame:
        """Add ``vocabulary`` and ``detected`` for the (already trimmed) ``entity_id``."""
        named = join_lookup(df, self.names, F.col("entity_id") == F.col("entity_name"))
        return (named.withColumn("vocabulary", F.coalesce("label", F.expr(self.rewritten_expr("entity_id"))))
                .withColumn("detected", F.col("vocabulary") != F.col("entity_id"))
                .drop("entity_name", "label"))

    def rewritten_expr(self, id_expr: str) -> str:
        """SQL giving the vocabulary of an entity id that no exact name rule covers."""
        cur = id_expr
        for pattern, replacement in self.rewrites:
            cur = f"regexp_replace({cur}, {lit(pattern)}, {lit(replacement)})"
        if self.protect:
            protected = " OR ".join(f"contains(_v, {lit(p)})" for p in self.protect)
        else:
            protected = "false"
        return (f"element_at(transform(array({cur}), _v -> CASE WHEN {protected} THEN _v "
                f"ELSE regexp_replace(_v, '(?s)^([^/]*/).*$', '$1') END), 1)")


def entity_edges(coded: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per embedded contextual entity with a non-empty trimmed id.

    ``provider`` is the data provider code, else the provider code, else 0.
    The entity struct is kept as ``_entity`` for per-edge measurements.
    """
    keep = keep or []
    ctx = ", ".join(lit(t) for t in CONTEXTUAL_TYPES)
    edges = (f"filter(transform(filter(entities, e -> e.type IN ({ctx})), e -> named_struct("
             f"'type', e.type, 'pos', e.pos, 'entity_id', {trim_ws('e.about')}, '_entity', e)), "
             f"x -> x.entity_id IS NOT NULL AND x.entity_id <> '')")
    provider = (F.when(F.col("data_provider_code") != 0, F.col("data_provider_code"))
                .when(F.col("provider_code") != 0, F.col("provider_code")).otherwise(F.lit(0)))
    return (compute_once(coded, {"_pp": first_entity("Proxy", "provider"),
                                 "_ep": first_entity("Proxy", "enriched")})
            .select("line_id", "record_id", provider.cast("int").alias("provider"), "_pp", "_ep",
                    *keep, F.inline(F.expr(edges))))


def cardinality_expr() -> str:
    """Per edge: the instance count of each field of its type, in schema order."""
    cases = " ".join(
        f"WHEN type = {lit(t)} THEN transform({str_array(ENTITY_FIELDS[t])}, "
        f"f -> {field_size_dynamic('_entity', 'f')})"
        for t in CONTEXTUAL_TYPES)
    return f"CASE {cases} END"


def linkage_expr() -> str:
    """Per edge: 0 nobody, 1 provider, 2 enrichment, 3 both; the first linking field decides."""
    def links(proxy: str) -> str:
        return (f"exists(coalesce({proxy}.fields[f], array()), i -> {trim_ws("i.resource")} <=> entity_id "
                f"OR {trim_ws("i.value")} <=> entity_id)")
    return (f"aggregate({str_array(LINKABLE_FIELDS)}, 0, (acc, f) -> CASE WHEN acc <> 0 THEN acc "
            f"ELSE CAST({links('_pp')} AS INT) + 2 * CAST({links('_ep')} AS INT) END)")


def with_edge_measures(edges: DataFrame, rules: VocabularyRules | None = None) -> DataFrame:
    """Add cardinality, linkage and (with rules) vocabulary and detected."""
    out = (edges.withColumn("cardinality", F.expr(cardinality_expr()))
           .withColumn("linkage", F.expr(linkage_expr())))
    return out if rules is None else rules.add_vocabulary(out)


def classify_ids(ids: DataFrame, rules: VocabularyRules) -> DataFrame:
    """(entity_id, vocabulary, detected) for a table of distinct ids."""
    return rules.add_vocabulary(ids.select("entity_id"))


def _with_reach(records: DataFrame) -> DataFrame:
    """line_id, record_id, ``_ents`` (type, id, link targets of each entity),
    ``_pt`` (every target of a proxy instance) and ``_reached`` (ids reached from
    the proxies by following entity-to-entity links inside the record to any
    depth), all computed within the record."""
    ctx = ", ".join(lit(t) for t in CONTEXTUAL_TYPES)
    targets = (f"filter(flatten(transform(coalesce(map_values(e.fields), array()), v -> flatten("
               f"transform(v, i -> array({trim_ws('i.resource')}, {trim_ws('i.value')}))))), "
               f"x -> x IS NOT NULL)")
    ents = (f"filter(transform(filter(entities, e -> e.type IN ({ctx})), e -> named_struct("
            f"'type', e.type, 'id', {trim_ws('e.about')}, 'targets', array_distinct({targets}))), "
            f"x -> x.id IS NOT NULL AND x.id <> '')")
    proxy_targets = (f"array_distinct(flatten(transform(filter(entities, e -> e.type = 'Proxy'), "
                     f"e -> {targets})))")
    reached = ("aggregate(sequence(1, greatest(size(_ents), 1)), "
               "array_distinct(filter(transform(_ents, x -> x.id), id -> array_contains(_pt, id))), "
               "(r, k) -> array_union(r, flatten(transform(filter(_ents, x -> array_contains(r, x.id)), "
               "x -> x.targets))))")
    out = compute_once(records, {"_ents": ents, "_pt": proxy_targets}, keep=["line_id", "record_id"])
    return compute_once(out, {"_reached": reached})


def disconnected_entities(records: DataFrame) -> DataFrame:
    """Per record: entities, those no proxy links to, and those still unreachable
    after following entity-to-entity links inside the record to any depth."""
    return (_with_reach(records)
            .select("line_id", "record_id",
                    F.size("_ents").alias("entities"),
                    F.expr("size(filter(_ents, x -> NOT array_contains(_pt, x.id)))").alias("unlinked"),
                    F.expr("size(filter(_ents, x -> NOT array_contains(_reached, x.id)))")
                    .alias("unreachable")))


def unreachable_entities(records: DataFrame) -> DataFrame:
    """One row per entity occurrence that no proxy links to: its record, type and
    id, and whether links between entities still reach it.

    Curators fix the rows with ``reachable`` false first: nothing in the record
    leads to those entities.  Repeated occurrences of an id give repeated rows,
    as in the per-record counts.
    """
    unlinked = ("transform(filter(_ents, x -> NOT array_contains(_pt, x.id)), x -> named_struct("
                "'type', x.type, 'entity_id', x.id, 'reachable', array_contains(_reached, x.id)))")
    return _with_reach(records).select("line_id", "record_id", F.inline(F.expr(unlinked)))
