"""Per-record completeness measurements.

Each measurement is one projection over the canonical records: the counts of
a whole layout are computed as one array column with higher-order functions
(so wide layouts never hit code-generation limits) and turned into long rows
only where a report needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.plan import compute_once
from recordqa.functions.sql import (field_size_dynamic, first_entity, link_targets, lit,
                                    str_array, trim_ws)
from recordqa.schema import (CATEGORIES, COMPLETENESS_LABELS, COMPLETENESS_TYPES,
                             CONTEXTUAL_TYPES, ENTITY_FIELDS, FIELD_CATALOG, LINKABLE_FIELDS,
                             LONG_SUBJECT_CHARS, PLACEHOLDERS, PROXY_FIELDS, SIDE_LABELS, SIDES,
                             SIDE_TYPES)


def with_side_views(records: DataFrame) -> DataFrame:
    """Add each side's first proxy, its link targets and the entities it links.

    An entity is linked by a side when an instance of one of the side proxy's
    linkable fields has a resource or value equal to the entity id, both
    trimmed of white space (case counts).
    """
    ctx = ", ".join(lit(t) for t in CONTEXTUAL_TYPES)
    out = compute_once(records, {f"_{side}_proxy": first_entity("Proxy", side) for side in SIDES})
    out = compute_once(out, {f"_{side}_links": link_targets(f"_{side}_proxy", LINKABLE_FIELDS)
                             for side in SIDES})
    return compute_once(out, {
        f"_{side}_linked": (f"filter(entities, e -> e.type IN ({ctx}) AND e.about IS NOT NULL "
                            f"AND array_contains(_{side}_links, {trim_ws('e.about')}))")
        for side in SIDES})


def _summed_counts(entities: str, type_: str) -> str:
    """Per field of a type, instances summed over the given entities of that type."""
    fields = ENTITY_FIELDS[type_]
    return (f"flatten(transform(array(filter({entities}, e -> e.type = {lit(type_)})), found -> "
            f"transform({str_array(fields)}, f -> aggregate(found, CAST(0 AS BIGINT), "
            f"(a, e) -> a + {field_size_dynamic('e', 'f')}))))")


def _proxy_counts(proxy: str) -> str:
    return f"transform({str_array(PROXY_FIELDS)}, f -> {field_size_dynamic(proxy, 'f')})"


def side_counts_expr() -> str:
    """The 224 side-cardinality counts in field-catalog order (needs side views)."""
    parts = []
    for side in SIDES:
        parts.append(_proxy_counts(f"_{side}_proxy"))
        for type_ in SIDE_TYPES[1:]:
            parts.append(_summed_counts(f"_{side}_linked", type_))
    return "concat(" + ", ".join(parts) + ")"


def with_side_counts(records: DataFrame) -> DataFrame:
    """Add ``side_counts``: array of the 224 counts in field-catalog order."""
    viewed = with_side_views(records)
    return compute_once(viewed, {"side_counts": side_counts_expr()}, keep=records.columns)


def side_cardinality(records: DataFrame) -> DataFrame:
    """Long form of the side-cardinality table: 224 rows per record, zeros included."""
    n = len(SIDE_LABELS)
    rows = (f"transform(side_counts, (c, i) -> named_struct("
            f"'side', CASE WHEN i < {n} THEN 'provider' ELSE 'enriched' END, "
            f"'field', element_at({str_array(SIDE_LABELS)}, i % {n} + 1), 'count', CAST(c AS BIGINT)))")
    return with_side_counts(records).select("line_id", "record_id", F.inline(F.expr(rows)))


# Field index of the one marker row each record adds when asked, so that group
# sizes come out of the same aggregation as the counts.
RECORD_MARKER = -1


def positive_side_counts(records: DataFrame, keep: list[str], marker: bool = False) -> DataFrame:
    """(keep..., idx, value) for every side-cardinality count above 0.

    ``idx`` is the 0-based field-catalog position; zero counts produce no row,
    which keeps the long form sparse.  With ``marker`` each record also gives
    one row (idx -1, value 1).
    """
    rows = ("filter(transform(side_counts, (c, i) -> named_struct('idx', i, 'value', c)), "
            "x -> x.value > 0)")
    if marker:
        rows = f"concat(array(named_struct('idx', {RECORD_MARKER}, 'value', CAST(1 AS BIGINT))), {rows})"
    return with_side_counts(records).select(*keep, F.inline(F.expr(rows)))


def catalog_label(idx_col: str = "idx"):
    """Field-catalog label of a 0-based position."""
    return F.element_at(F.array(*[F.lit(x) for x in FIELD_CATALOG]),
                        (F.col(idx_col) + 1).cast("int"))


def field_catalog(spark) -> DataFrame:
    """The side-cardinality columns with their 0-based positions."""
    return spark.createDataFrame(list(enumerate(FIELD_CATALOG)), "index int, field string")


# ---------------------------------------------------------------------------
# Completeness fields (125), scores and problems.

def completeness_counts_expr() -> str:
    """Instance counts of the 125 completeness fields, in layout order."""
    parts = []
    for type_ in COMPLETENESS_TYPES:
        if type_ == "Proxy":
            parts.append(_proxy_counts("_provider_proxy"))
        elif type_ in ("ProvidedCHO", "Aggregation"):
            parts.append(f"transform({str_array(ENTITY_FIELDS[type_])}, "
                         f"f -> {field_size_dynamic('_first_' + type_, 'f')})")
        else:
            parts.append(_summed_counts("entities", type_))
    return "concat(" + ", ".join(parts) + ")"


def with_completeness_counts(records: DataFrame) -> DataFrame:
    """Add ``field_counts`` (125 counts) to each record."""
    firsts = compute_once(records, {
        "_provider_proxy": first_entity("Proxy", "provider"),
        "_first_ProvidedCHO": first_entity("ProvidedCHO"),
        "_first_Aggregation": first_entity("Aggregation")})
    return compute_once(firsts, {"field_counts": completeness_counts_expr()}, keep=records.columns)


def field_cardinality(records: DataFrame) -> DataFrame:
    """Per record and completeness field: instance count and presence flag."""
    rows = (f"transform(field_counts, (c, i) -> named_struct("
            f"'field', element_at({str_array(COMPLETENESS_LABELS)}, i + 1), 'count', CAST(c AS BIGINT), "
            f"'exists', CAST(c > 0 AS INT)))")
    return with_completeness_counts(records).select("line_id", F.inline(F.expr(rows)))


def category_score_exprs(counts: str = "field_counts") -> dict[str, str]:
    """SQL per category: filled slots over slots, from the 125 counts."""
    index = {label: i + 1 for i, label in enumerate(COMPLETENESS_LABELS)}
    exprs = {"total": f"size(filter({counts}, x -> x > 0)) / {len(COMPLETENESS_LABELS)}D"}
    for name, slots in CATEGORIES.items():
        filled = []
        for slot in slots:
            cond = " OR ".join(f"element_at({counts}, {index[f]}) > 0" for f in slot)
            filled.append(f"CAST(({cond}) AS INT)")
        exprs[name] = f"({' + '.join(filled)}) / {len(slots)}D"
    return exprs


def with_scores(records_with_counts: DataFrame) -> DataFrame:
    """Add one double column per category score (``score_<category>``)."""
    out = records_with_counts
    for name, expr in category_score_exprs().items():
        out = out.withColumn(f"score_{name}", F.expr(expr).cast("double"))
    return out


def completeness_scores(records: DataFrame) -> DataFrame:
    """Per record and category: the share of filled slots."""
    scored = with_scores(with_completeness_counts(records))
    names = list(category_score_exprs())
    return scored.select("line_id", F.inline(F.array(*[
        F.struct(F.lit(n).alias("category"), F.col(f"score_{n}").alias("score")) for n in names])))


def problem_exprs(proxy: str = "_provider_proxy", placeholders=PLACEHOLDERS) -> dict[str, str]:
    """SQL for the three catalogued problems of a record's provider proxy."""
    def inst(f):
        return f"coalesce({proxy}.fields[{lit(f)}], array())"
    ph = ", ".join(lit(p) for p in placeholders)
    long_subjects = (f"size(filter({inst('dc:subject')}, i -> i.value IS NOT NULL "
                     f"AND char_length(i.value) > {LONG_SUBJECT_CHARS}))")
    same = (f"CAST(exists({inst('dc:title')}, t -> t.value IS NOT NULL AND {trim_ws('t.value')} <> '' "
            f"AND exists({inst('dc:description')}, d -> d.value <=> t.value)) AS INT)")
    empty_check = f"i -> i.value IS NOT NULL AND ({trim_ws('i.value')} = '' OR {trim_ws('i.value')} IN ({ph}))"
    empty = " + ".join(f"size(filter({inst(f)}, {empty_check}))"
                       for f in ["dc:title", "dc:description", "dc:subject"])
    return {"long_subjects": long_subjects, "title_is_description": same,
            "empty_strings": f"({empty})"}


def with_problems(records: DataFrame) -> DataFrame:
    out = compute_once(records, {"_provider_proxy": first_entity("Proxy", "provider")})
    return compute_once(out, {name: F.coalesce(F.expr(expr), F.lit(0)).cast("int")
                              for name, expr in problem_exprs().items()}, keep=records.columns)


def problem_catalog(records: DataFrame) -> DataFrame:
    """Per record: long subjects, title equal to a description, empty strings."""
    return with_problems(records).select("line_id", "long_subjects", "title_is_description",
                                         "empty_strings")


def record_report(records: DataFrame) -> DataFrame:
    """Per record and proxy field: missing, empty (only blank literals) or existing."""
    status = (f"transform({str_array(PROXY_FIELDS)}, f -> named_struct('field', f, "
              f"'instances', {field_size_dynamic('p', 'f')}, "
              f"'blank', CASE WHEN f = 'rdf:about' THEN false ELSE forall(coalesce(p.fields[f], array()), "
              f"i -> i.value IS NOT NULL AND i.resource IS NULL AND {trim_ws('i.value')} = '') END))")
    return (compute_once(records, {"p": first_entity("Proxy", "provider")}, keep=["line_id"])
            .select("line_id", F.inline(F.expr(status)))
            .select("line_id", "field",
                    F.when(F.col("instances") == 0, "missing")
                    .when(F.col("blank"), "empty").otherwise("existing").alias("status"),
                    F.col("instances").cast("bigint").alias("instances")))
