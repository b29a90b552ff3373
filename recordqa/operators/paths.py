"""Path extraction and dialect conversion over parsed record documents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.plan import compute_once
from recordqa.functions.sql import lit
from recordqa.operators.normalize import as_list, bean_key_to_prefixed, dialect_expr, record_id_expr
from recordqa.schema import BEAN_LISTS, BEAN_SIDE_FLAG, BEAN_WEB_RESOURCES, PREFIXED_LISTS

_STEP = re.compile(r"\.([^.\[\]]+)|\[\s*'([^']*)'\s*\]|\[\s*\"([^\"]*)\"\s*\]|\[(\d+|\*)\]")


def parse_path(path: str) -> list[tuple[str, str]]:
    """Split a path such as ``$.proxies[*].dcTitle[0]`` into (kind, arg) steps."""
    if not path.startswith("$"):
        raise ValueError(f"path must start with '$': {path}")
    steps, pos = [], 1
    while pos < len(path):
        m = _STEP.match(path, pos)
        if not m:
            raise ValueError(f"cannot parse path {path!r} at {pos}")
        key = m.group(1) or m.group(2) or m.group(3)
        if key is not None:
            steps.append(("member", key))
        elif m.group(4) == "*":
            steps.append(("all", ""))
        else:
            steps.append(("index", m.group(4)))
        pos = m.end()
    return steps


def path_values_expr(path: str, doc: str = "doc") -> str:
    """SQL giving the values reached by ``path`` as array<string>, in document order.

    A list step on a non-list value treats it as a one-element list; a
    missing member or a null yields nothing.  Tagged literals and links give
    their value or URI, other objects and lists their JSON text.
    """
    cur = f"array({doc})"
    for kind, arg in parse_path(path):
        if kind == "member":
            p = lit(f'$["{arg}"]')
            cur = (f"filter(transform({cur}, v -> try_variant_get(v, {p}, 'variant')), "
                   f"x -> x IS NOT NULL AND NOT is_variant_null(x))")
        elif kind == "all":
            cur = (f"filter(flatten(transform({cur}, v -> coalesce(try_variant_get(v, '$', "
                   f"'array<variant>'), array(v)))), x -> NOT is_variant_null(x))")
        else:
            i = int(arg)
            cur = (f"filter(transform({cur}, v -> CASE WHEN try_variant_get(v, '$', 'array<variant>') "
                   f"IS NULL THEN (CASE WHEN {i} = 0 THEN v END) "
                   f"ELSE try_variant_get(v, '$[{i}]', 'variant') END), "
                   f"x -> x IS NOT NULL AND NOT is_variant_null(x))")
    return (f"transform({cur}, v -> coalesce(try_variant_get(v, '$[\"#value\"]', 'string'), "
            f"try_variant_get(v, '$[\"@resource\"]', 'string'), try_variant_get(v, '$', 'string')))")


def extract_paths(valid: DataFrame, paths: dict[str, str]) -> DataFrame:
    """One row per valid line and named path: the values found there."""
    entries = [F.struct(F.lit(name).alias("name"), F.expr(path_values_expr(p)).alias("values"))
               for name, p in paths.items()]
    return valid.select("line_id", F.inline(F.array(*entries)))


def _linked(value: str) -> str:
    """SQL for a field value whose bare URIs become ``{"@resource": uri}``, in lists and inner lists too."""
    def one(x: str) -> str:
        text = f"CASE WHEN schema_of_variant({x}) = 'STRING' THEN try_variant_get({x}, '$', 'string') END"
        return (f"CASE WHEN {text} LIKE 'http://%' OR {text} LIKE 'https://%' "
                f"THEN to_variant_object(named_struct('@resource', {text})) ELSE {x} END")

    def each(x: str, name: str, inner: str) -> str:
        return (f"CASE WHEN schema_of_variant({x}) LIKE 'ARRAY%' THEN to_variant_object(transform("
                f"try_variant_get({x}, '$', 'array<variant>'), {name} -> {inner})) ELSE {one(x)} END")

    return each(value, "a", each("a", "b", one("b")))


def _prefixed_entity(obj: str) -> str:
    """SQL for one bean entity with prefixed keys; anything but an object stays as it is."""
    name = f"CASE WHEN e.key = 'about' THEN '@about' ELSE {bean_key_to_prefixed('e.key')} END"
    flag = "to_variant_object(array(CAST(lower(try_variant_get(e.value, '$', 'string')) = 'true' AS STRING)))"
    value = (f"CASE WHEN e.key = 'about' THEN e.value WHEN e.key = {lit(BEAN_SIDE_FLAG)} AND "
             f"schema_of_variant(e.value) IN ('BOOLEAN', 'STRING') THEN {flag} ELSE {_linked('e.value')} END")
    entries = (f"transform(filter(map_entries(try_variant_get({obj}, '$', 'map<string,variant>')), "
               f"e -> e.key <> {lit(BEAN_WEB_RESOURCES)}), e -> named_struct('k', {name}, 'v', {value}))")
    # keys that map to one name give one field with the values of all, in order
    joined = ("to_variant_object(flatten(transform(filter(s, y -> y.k = n), y -> "
              "coalesce(try_variant_get(y.v, '$', 'array<variant>'), array(y.v)))))")
    merged = (f"transform(array_distinct(transform(s, y -> y.k)), n -> struct(n, CASE WHEN "
              f"size(filter(s, y -> y.k = n)) = 1 THEN filter(s, y -> y.k = n)[0].v ELSE {joined} END))")
    return (f"CASE WHEN schema_of_variant({obj}) LIKE 'OBJECT%' THEN to_variant_object(map_from_entries("
            f"transform(array({entries}), s -> {merged})[0])) ELSE {obj} END")


def convert_dialect(valid: DataFrame) -> DataFrame:
    """Prefixed-dialect JSON text for each valid line with its parsed ``doc``.

    Prefixed records are returned as parsed.  In bean records the entity lists and
    their fields get prefixed names, ids become ``@about``, bare URIs links, and the
    side flag ``["true"]`` or ``["false"]``; web resources move to a top-level list.
    Everything else stays as it is: scalars, inner lists and unknown keys too.
    """
    lists = {BEAN_LISTS[t]: key for t, key in PREFIXED_LISTS.items() if t in BEAN_LISTS}
    web = PREFIXED_LISTS["WebResource"]
    resources = (f"flatten(transform({as_list('doc', BEAN_LISTS['Aggregation'])}, "
                 f"o -> {as_list('o', BEAN_WEB_RESOURCES)}))")
    found = ", ".join([*(f"named_struct('k', {lit(key)}, 'v', {as_list('doc', bean)})" for bean, key in lists.items()),
                       f"named_struct('k', {lit(web)}, 'v', {resources})"])
    entities = (f"transform(filter(array({found}), l -> size(l.v) > 0 OR l.k = {lit(web)}), l -> "
                f"named_struct('k', l.k, 'v', to_variant_object(transform(l.v, o -> {_prefixed_entity('o')}))))")
    taken = ", ".join(lit(k) for k in [*lists, *lists.values(), web])
    others = (f"transform(filter(map_entries(try_variant_get(doc, '$', 'map<string,variant>')), e -> e.key NOT IN ({taken})), "
              f"e -> named_struct('k', e.key, 'v', CASE WHEN e.key = 'identifier' AND record_id IS NOT NULL "
              f"THEN CAST(record_id AS VARIANT) ELSE e.value END))")
    records = compute_once(valid, {"record_id": record_id_expr(), "dialect": dialect_expr()}, keep=["line_id", "doc"])
    return records.select(
        "line_id",
        F.expr(f"CASE WHEN dialect = 'prefixed' THEN to_json(doc) "
               f"ELSE to_json(to_variant_object(map_from_entries(concat({others}, {entities})))) END").alias("json"))
