"""Normalization of records in either JSON dialect into one canonical table.

The canonical record holds its entities as
``array<struct<type, pos, about, side, fields map<string, array<instance>>>>``
where an instance is ``struct<value, lang, resource>``.  Both dialects are
read through Spark's variant type, so mixed shapes (a bare scalar where a list
is usual, a list inside a list, an object) never null a whole record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.plan import compute_once
from recordqa.functions.sql import lit
from recordqa.operators.plain_records import plain_records
from recordqa.schema import (BEAN_LISTS, BEAN_SIDE_FLAG, BEAN_WEB_RESOURCES, ENTITY_FIELDS, ENTITY_TYPES,
                             NAMESPACES, PREFIXED_LISTS, SIDE_FLAG)
from recordqa.sources.lines import parse_lines

INSTANCE_TYPE = "struct<value:string,lang:string,resource:string>"
ENTITY_TYPE = (f"struct<type:string,pos:int,about:string,side:string,"
               f"fields:map<string,array<{INSTANCE_TYPE}>>>")

_NS_RE = "^(" + "|".join(NAMESPACES) + ")[A-Z]"


def _path(key: str) -> str:
    return f"$[\"{key}\"]"


def as_list(doc: str, key: str) -> str:
    """Value at a top-level key as a list of non-null variants."""
    p = lit(_path(key))
    return (f"filter(coalesce(try_variant_get({doc}, {p}, 'array<variant>'), "
            f"array(try_variant_get({doc}, {p}, 'variant'))), "
            f"x -> x IS NOT NULL AND NOT is_variant_null(x))")


def bean_form(prefixed: str) -> str:
    """The bean key of a prefixed field name: namespace + capitalised local name."""
    ns, local = prefixed.split(":", 1)
    return ns + local[:1].upper() + local[1:]


def _known_keys() -> dict[str, str]:
    names = {f for fields in ENTITY_FIELDS.values() for f in fields if f != "rdf:about"}
    names |= {"edm:country", "edm:language"}
    known = {bean_form(f): f for f in sorted(names)}
    known[BEAN_SIDE_FLAG] = SIDE_FLAG
    return known


def bean_key_to_prefixed(key: str) -> str:
    """SQL expression renaming a bean field key to its prefixed name.

    Keys of the schema's fields are looked up in a map built by the naming
    rule; only other keys go through the rule's regular expression.
    """
    lookup = "map(" + ", ".join(f"{lit(b)}, {lit(p)}" for b, p in _known_keys().items()) + ")"
    return f"coalesce({lookup}[{key}], {_bean_key_rule(key)})"


def _bean_key_rule(key: str) -> str:
    return (f"CASE WHEN {key} = {lit(BEAN_SIDE_FLAG)} THEN {lit(SIDE_FLAG)} "
            f"WHEN {key} RLIKE {lit(_NS_RE)} THEN concat("
            f"regexp_extract({key}, {lit(_NS_RE)}, 1), ':', "
            f"lower(substr({key}, length(regexp_extract({key}, {lit(_NS_RE)}, 1)) + 1, 1)), "
            f"substr({key}, length(regexp_extract({key}, {lit(_NS_RE)}, 1)) + 2)) "
            f"ELSE {key} END")


def _instances(x: str, bean: bool) -> str:
    """Instances of one field value: wrap scalars, flatten one inner list level.

    An object element is cast once to map<string,string> (tagged literal or
    link); any other element is read once as text.
    """
    flat = (f"filter(flatten(transform(coalesce(try_variant_get({x}, '$', 'array<variant>'), "
            f"array({x})), e -> coalesce(try_variant_get(e, '$', 'array<variant>'), array(e)))), "
            f"e -> e IS NOT NULL AND NOT is_variant_null(e))")
    probe = (f"transform({flat}, e -> named_struct('m', try_variant_get(e, '$', 'map<string,string>'), "
             f"'e', e))")
    probe = (f"transform({probe}, q -> named_struct('m', q.m, "
             f"'s', CASE WHEN q.m IS NULL THEN try_variant_get(q.e, '$', 'string') END))")
    if bean:
        link = "(p.m IS NULL AND (startswith(p.s, 'http://') OR startswith(p.s, 'https://')))"
    else:
        link = "false"
    return (f"transform({probe}, p -> named_struct("
            f"'value', CASE WHEN p.m IS NOT NULL THEN p.m['#value'] WHEN {link} THEN NULL ELSE p.s END, "
            f"'lang', p.m['@lang'], "
            f"'resource', CASE WHEN p.m IS NOT NULL THEN p.m['@resource'] WHEN {link} THEN p.s END))")


def _fields(m: str, bean: bool) -> str:
    """The field map of an entity object (``m`` is map<string,variant>)."""
    if bean:
        kept = f"map_filter({m}, (k, x) -> k NOT IN ('about', {lit(BEAN_WEB_RESOURCES)}))"
        values = f"transform_values({kept}, (k, x) -> {_instances('x', True)})"
        names = f"transform(map_keys({kept}), k -> {bean_key_to_prefixed('k')})"
        # keys that map to one name give one field with the instances of all, in order
        merged = (f"transform(array({values}), v -> map_from_entries(transform(array_distinct({names}), n -> "
                  f"struct(n, flatten(map_values(map_filter(v, (k, x) -> {bean_key_to_prefixed('k')} = n)))))))[0]")
        return (f"CASE WHEN size(array_distinct({names})) = size({names}) "
                f"THEN transform_keys({values}, (k, x) -> {bean_key_to_prefixed('k')}) ELSE {merged} END")
    kept = f"map_filter({m}, (k, x) -> k <> '@about')"
    return f"transform_values({kept}, (k, x) -> {_instances('x', False)})"


def _entities(objects: str, type_: str, bean: bool) -> str:
    """Canonical entity structs of one type from a list of variant objects."""
    about_key = "about" if bean else "@about"
    flag_key = BEAN_SIDE_FLAG if bean else SIDE_FLAG
    maps = (f"filter(transform({objects}, o -> try_variant_get(o, '$', 'map<string,variant>')), "
            f"m -> m IS NOT NULL)")
    if type_ == "Proxy":
        flag = (f"lower(coalesce(try_variant_get(m[{lit(flag_key)}], '$[0]', 'string'), "
                f"try_variant_get(m[{lit(flag_key)}], '$', 'string')))")
        side = f"CASE WHEN {flag} = 'true' THEN 'enriched' ELSE 'provider' END"
    else:
        side = "CAST(NULL AS STRING)"
    about = (f"coalesce(try_variant_get(m[{lit(about_key)}], '$[0]', 'string'), "
             f"try_variant_get(m[{lit(about_key)}], '$', 'string'))")
    return (f"transform({maps}, (m, i) -> named_struct("
            f"'type', {lit(type_)}, 'pos', i, 'about', {about}, 'side', {side}, "
            f"'fields', {_fields('m', bean)}))")


def _all_entities(doc: str, bean: bool) -> str:
    parts = []
    for type_ in ENTITY_TYPES:
        if bean and type_ == "WebResource":
            aggs = as_list(doc, BEAN_LISTS["Aggregation"])
            objects = (f"filter(flatten(transform({aggs}, a -> coalesce("
                       f"try_variant_get(a, {lit(_path(BEAN_WEB_RESOURCES))}, 'array<variant>'), "
                       f"array()))), x -> x IS NOT NULL AND NOT is_variant_null(x))")
        else:
            key = BEAN_LISTS[type_] if bean else PREFIXED_LISTS[type_]
            objects = as_list(doc, key)
        parts.append(f"CAST({_entities(objects, type_, bean)} AS array<{ENTITY_TYPE}>)")
    return "concat(" + ", ".join(parts) + ")"


def dialect_expr(doc: str = "doc") -> str:
    """'bean' when the object has key 'proxies', else 'prefixed'."""
    return (f"CASE WHEN try_variant_get({doc}, '$.proxies', 'variant') IS NOT NULL "
            f"THEN 'bean' ELSE 'prefixed' END")


def record_id_expr(doc: str = "doc") -> str:
    """The identifier without one leading '/', null unless it is a string."""
    ident = f"try_variant_get({doc}, '$.identifier', 'variant')"
    return (f"CASE WHEN schema_of_variant({ident}) = 'STRING' THEN "
            f"regexp_replace(try_variant_get({doc}, '$.identifier', 'string'), '^/', '') END")


def dataset_name_expr(doc: str = "doc") -> str:
    """First collection name of 'sets', null if missing or empty."""
    return f"try_element_at(transform({as_list(doc, 'sets')}, x -> try_variant_get(x, '$', 'string')), 1)"


def normalize(valid: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical records from valid lines carrying a parsed ``doc`` column.

    Output: ``line_id, record_id, dialect, entities`` plus the columns named in
    ``keep`` and ``dataset_name`` (the first collection name), which the
    dimension lookup needs and which is cheap to take while the document is
    parsed.  Where ``valid`` has the text of its lines, records in the usual
    shapes are read from there, which takes a fraction of the time.
    """
    keep = keep or []
    columns = {
        "record_id": record_id_expr(),
        "dialect": dialect_expr(),
        "dataset_name": dataset_name_expr(),
        "entities": (f"CASE WHEN {dialect_expr()} = 'bean' THEN {_all_entities('doc', True)} "
                     f"ELSE {_all_entities('doc', False)} END"),
    }
    if "line" in valid.columns and "_plain" not in valid.columns:
        valid = valid.withColumn("_plain", plain_records(F.col("line"), f"array<{ENTITY_TYPE}>"))
    if "_plain" in valid.columns:
        columns = {name: f"CASE WHEN _plain IS NOT NULL THEN _plain.{name} ELSE {general} END"
                   for name, general in columns.items()}
    return compute_once(valid, columns, keep=["line_id", *keep])


def read_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Canonical records of all lines, as :func:`normalize` gives them, with ``valid``.

    Only lines without a record in the usual shapes are parsed into a document.
    Rows that are not ``valid`` hold no record.
    """
    plain = lines.withColumn("_plain", plain_records(F.col("line"), f"array<{ENTITY_TYPE}>"))
    parsed = parse_lines(plain.withColumn("_rest", F.when(F.col("_plain").isNull(), F.col("line"))), "_rest")
    return normalize(parsed.withColumn("valid", F.col("valid") | F.col("_plain").isNotNull()), [*(keep or []), "valid"])
