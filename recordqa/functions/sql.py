"""Small builders of Spark SQL expression text.

Operators that need higher-order functions over nested records write them as
SQL text; these helpers quote values and build the repeated fragments.
"""

from __future__ import annotations

from collections.abc import Iterable

from recordqa.schema import TRIM_CHARS


def lit(value: str) -> str:
    """A Spark SQL string literal for ``value``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    escaped = escaped.replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")
    return f"'{escaped}'"


def str_array(values: Iterable[str]) -> str:
    """A Spark SQL array literal of strings."""
    return "array(" + ", ".join(lit(v) for v in values) + ")"


def trim_ws(expr: str) -> str:
    """Trim surrounding white space, tabs and line breaks included."""
    return f"btrim({expr}, {lit(TRIM_CHARS)})"


def field_size(entity: str, field: str) -> str:
    """Number of instances of a field in an entity struct (0 when absent)."""
    if field == "rdf:about":
        return f"CAST({entity}.about IS NOT NULL AS BIGINT)"
    return f"CAST(coalesce(size({entity}.fields[{lit(field)}]), 0) AS BIGINT)"


def field_size_dynamic(entity: str, field_var: str) -> str:
    """Like :func:`field_size` with the field name held by a lambda variable."""
    return (f"CAST(CASE WHEN {field_var} = 'rdf:about' THEN CAST({entity}.about IS NOT NULL AS INT) "
            f"ELSE coalesce(size({entity}.fields[{field_var}]), 0) END AS BIGINT)")


def first_entity(type_: str, side: str | None = None, entities: str = "entities") -> str:
    """The first entity of a type (and proxy side), or null."""
    cond = f"e.type = {lit(type_)}"
    if side is not None:
        cond += f" AND e.side = {lit(side)}"
    return f"try_element_at(filter({entities}, e -> {cond}), 1)"


def entities_of(type_: str, entities: str = "entities") -> str:
    """All entities of one type, in record order."""
    return f"filter({entities}, e -> e.type = {lit(type_)})"


def link_targets(proxy: str, fields: Iterable[str]) -> str:
    """Distinct trimmed resources and values of a proxy's linkable fields."""
    parts = []
    for f in fields:
        parts.append(
            f"transform(coalesce({proxy}.fields[{lit(f)}], array()), "
            f"i -> array({trim_ws('i.resource')}, {trim_ws('i.value')}))")
    return ("array_distinct(filter(flatten(flatten(array(" + ", ".join(parts)
            + "))), x -> x IS NOT NULL))")
