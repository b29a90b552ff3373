"""Multilinguality of records: tagged literals and languages per field and side.

For each side's first proxy and each multilingual field, the instances'
language tags are gathered once into an array column; every field and record
metric is then derived from those arrays inside the same projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.plan import compute_once
from recordqa.functions.sql import first_entity, lit, str_array
from recordqa.schema import FIELD_METRICS, MULTILINGUAL_FIELDS, RECORD_MULTILINGUALITY, SIDES


def with_language_arrays(records: DataFrame) -> DataFrame:
    """Add ``_ml_<side>``: per multilingual field, (instances n, tags array)."""
    proxies = compute_once(records, {f"_mp_{side}": first_entity("Proxy", side) for side in SIDES})
    return compute_once(proxies, {
        f"_ml_{side}": (f"transform({str_array(MULTILINGUAL_FIELDS)}, f -> named_struct("
                        f"'n', coalesce(size(_mp_{side}.fields[f]), 0), "
                        f"'langs', filter(transform(coalesce(_mp_{side}.fields[f], array()), i -> i.lang), "
                        f"l -> l IS NOT NULL)))")
        for side in SIDES}, keep=records.columns)


def field_metrics_expr(side: str) -> str:
    """Per field of one side: (field, tagged, languages, per_language), null when absent."""
    return (f"transform(_ml_{side}, (x, i) -> named_struct("
            f"'side', {lit(side)}, 'field', element_at({str_array(MULTILINGUAL_FIELDS)}, i + 1), "
            f"'tagged', CASE WHEN x.n > 0 THEN CAST(size(x.langs) AS BIGINT) END, "
            f"'languages', CASE WHEN x.n > 0 THEN CAST(size(array_distinct(x.langs)) AS BIGINT) END, "
            f"'per_language', CASE WHEN x.n > 0 THEN coalesce(try_divide(CAST(size(x.langs) AS DOUBLE), "
            f"size(array_distinct(x.langs))), 0D) END))")


def field_multilinguality(records: DataFrame) -> DataFrame:
    """Per record, side and multilingual field: tagged, languages, per_language."""
    arr = with_language_arrays(records)
    return arr.select("line_id", F.inline(F.expr(
        f"concat({field_metrics_expr('provider')}, {field_metrics_expr('enriched')})")))


def _scope_metrics(langs_per_field: str) -> dict[str, str]:
    """The four record measures over one scope (array of per-field tag arrays)."""
    lpp = (f"aggregate(filter({langs_per_field}, l -> size(l) > 0), named_struct('s', 0D, 'c', 0), "
           f"(a, l) -> named_struct('s', a.s + size(array_distinct(l)), 'c', a.c + 1), "
           f"a -> CASE WHEN a.c = 0 THEN 0D ELSE a.s / a.c END)")
    tagged = f"aggregate({langs_per_field}, CAST(0 AS BIGINT), (a, l) -> a + size(l))"
    distinct = f"CAST(size(array_distinct(flatten({langs_per_field}))) AS BIGINT)"
    lpl = f"coalesce(try_divide(CAST({tagged} AS DOUBLE), {distinct}), 0D)"
    return {"languages_per_property": lpp, "tagged_literals": tagged,
            "distinct_languages": distinct, "literals_per_language": lpl}


def record_metric_exprs() -> dict[str, str]:
    """SQL for the twelve record multilinguality columns (needs language arrays)."""
    scopes = {
        "provider": "transform(_ml_provider, x -> x.langs)",
        "enriched": "transform(_ml_enriched, x -> x.langs)",
        "record": "zip_with(_ml_provider, _ml_enriched, (a, b) -> concat(a.langs, b.langs))",
    }
    exprs = {}
    for scope, langs in scopes.items():
        for measure, expr in _scope_metrics(langs).items():
            exprs[f"{measure}_{scope}"] = expr
    return {name: exprs[name] for name in RECORD_MULTILINGUALITY}


def with_record_metrics(records: DataFrame) -> DataFrame:
    """Add the twelve record multilinguality columns (and the language arrays)."""
    return compute_once(with_language_arrays(records), record_metric_exprs())


def record_multilinguality(records: DataFrame) -> DataFrame:
    """One row per record with the twelve multilinguality scores."""
    return with_record_metrics(records).select("line_id", *RECORD_MULTILINGUALITY)


def tagged_field_share(records: DataFrame) -> DataFrame:
    """Per record and side: fields present, fields with a tagged literal, their ratio."""
    arr = with_language_arrays(records)
    parts = []
    for side in SIDES:
        parts.append(
            f"named_struct('side', {lit(side)}, "
            f"'fields_present', size(filter(_ml_{side}, x -> x.n > 0)), "
            f"'fields_tagged', size(filter(_ml_{side}, x -> size(x.langs) > 0)), "
            f"'share', coalesce(try_divide(CAST(size(filter(_ml_{side}, x -> size(x.langs) > 0)) AS DOUBLE), "
            f"size(filter(_ml_{side}, x -> x.n > 0))), 0D))")
    return arr.select("line_id", F.inline(F.expr(f"array({', '.join(parts)})")))


def metric_values(records: DataFrame, keep: list[str]) -> DataFrame:
    """(keep..., field, value) for every non-null multilinguality value of a record.

    Field metrics are labelled ``<side>/<field>/<metric>``, record metrics
    ``record/<column>``; absent fields give no row, zeros stay.
    """
    out = with_record_metrics(records)
    side_parts = []
    for side in SIDES:
        for metric in FIELD_METRICS:
            side_parts.append(
                f"transform(_ml_{side}, (x, i) -> named_struct('field', concat({lit(side + '/')}, "
                f"element_at({str_array(MULTILINGUAL_FIELDS)}, i + 1), {lit('/' + metric)}), "
                f"'value', CASE WHEN x.n > 0 THEN {_metric_value(metric)} END))")
    record_parts = [f"array(named_struct('field', {lit('record/' + name)}, 'value', CAST({name} AS DOUBLE)))"
                    for name in RECORD_MULTILINGUALITY]
    all_values = f"filter(concat({', '.join(side_parts + record_parts)}), v -> v.value IS NOT NULL)"
    return out.select(*keep, F.inline(F.expr(all_values)))


def _metric_value(metric: str) -> str:
    if metric == "tagged":
        return "CAST(size(x.langs) AS DOUBLE)"
    if metric == "languages":
        return "CAST(size(array_distinct(x.langs)) AS DOUBLE)"
    return "coalesce(try_divide(CAST(size(x.langs) AS DOUBLE), size(array_distinct(x.langs))), 0D)"


def wide_field_metrics(records: DataFrame) -> DataFrame:
    """line_id, record_id and the 240 field metric columns (null where absent).

    All metrics are computed once as one array per record; the columns are
    plain reads of its elements.
    """
    out = with_language_arrays(records)
    per_side = [(f"flatten(transform(_ml_{side}, x -> array("
                 + ", ".join(f"CASE WHEN x.n > 0 THEN CAST({_metric_value(m)} AS DOUBLE) END"
                             for m in FIELD_METRICS) + ")))") for side in SIDES]
    out = compute_once(out, {"_metrics": f"concat({', '.join(per_side)})"}, keep=["line_id", "record_id"])
    cols, k = [], 0
    for side in SIDES:
        for field in MULTILINGUAL_FIELDS:
            for metric in FIELD_METRICS:
                typ = "double" if metric == "per_language" else "bigint"
                cols.append(F.col("_metrics")[k].cast(typ).alias(f"{side}/{field}/{metric}"))
                k += 1
    return out.select("line_id", "record_id", *cols)
