"""Plan-shaping helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, columns: dict[str, Column | str],
                 keep: list[str] | None = None) -> DataFrame:
    """Add expensive columns that later steps must not recompute.

    The columns are produced by a one-row ``inline`` generator.  The optimizer
    never copies a generator's outputs into later expressions or filters, so a
    filter on, or a lambda over, such a column reads the computed value instead
    of re-evaluating the expression that made it.  ``keep`` lists the columns
    carried along (all existing columns by default).
    """
    keep = df.columns if keep is None else keep
    keep = [c for c in keep if c not in columns]
    fields = [(F.expr(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
