"""Value uniqueness and term weights of descriptive fields.

Corpus-wide frequencies come from one aggregation per (field, value) or
(field, term), with partial results, and are joined back to the records.  Values
and terms that a large part of the corpus shares are joined where their rows
are, so they never come together in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.joins import join_common
from recordqa.functions.plan import compute_once
from recordqa.functions.spans import stored
from recordqa.functions.sql import first_entity, lit
from recordqa.schema import UNIQUENESS_FIELDS

# A term is a maximal run of Unicode letters or decimal digits.
TERM_PATTERN = r"[\p{L}\p{Nd}]+"


def field_values(records: DataFrame) -> DataFrame:
    """(line_id, field, values): literal values of the provider proxy, per scored field.

    Only lines with at least one value in the field give a row.
    """
    parts = [f"named_struct('field', {lit(name)}, 'values', filter(transform("
             f"coalesce(_uq_pp.fields[{lit(f)}], array()), i -> i.value), v -> v IS NOT NULL))"
             for name, f in UNIQUENESS_FIELDS]
    return (compute_once(records, {"_uq_pp": first_entity("Proxy", "provider")}, keep=["line_id"])
            .select("line_id", F.inline(F.expr(f"array({', '.join(parts)})")))
            .filter(F.size("values") > 0))


def value_uniqueness(values: DataFrame) -> DataFrame:
    """(line_id, field, value_count, score): mean rarity of a line's distinct values.

    With n lines sharing a value and N lines having the field, the score is
    1 - ln(n)/ln(N), or 1 when N is 1.  ``values`` are read several times and
    should be a stored table.
    """
    distinct_values = values.select("line_id", "field", F.explode(F.array_distinct("values")).alias("value"))
    sharing = stored(distinct_values.groupBy("field", "value").agg(F.count(F.lit(1)).alias("_sharing")), "sharing")
    having = values.groupBy("field").agg(F.count(F.lit(1)).alias("_having"))
    joined = (join_common(distinct_values, sharing, ["field", "value"], "_sharing")
              .join(F.broadcast(having), "field"))
    score = (F.when(F.col("_having") == 1, F.lit(1.0))
             .otherwise(1 - F.log(F.col("_sharing")) / F.log(F.col("_having"))))
    return (joined.groupBy("line_id", "field")
            .agg(F.avg("_sharing").alias("value_count"), F.avg(score).alias("score")))


def uniqueness_totals(values: DataFrame) -> DataFrame:
    """(field, records, values): lines with the field and its distinct values.

    Each line counts once, on the first value it lists.
    """
    per_value = (values.select("field", F.posexplode("values").alias("pos", "value"))
                 .groupBy("field", "value").agg(F.count_if(F.col("pos") == 0).alias("lines")))
    return per_value.groupBy("field").agg(F.sum("lines").alias("records"), F.count(F.lit(1)).alias("values"))


def term_weights(values: DataFrame) -> DataFrame:
    """(line_id, field, term, tf, df, weight = tf / df) over lower-cased terms."""
    terms = values.select(
        "line_id", "field",
        F.explode(F.flatten(F.transform("values", lambda v: F.regexp_extract_all(
            F.lower(v), F.lit(TERM_PATTERN), 0)))).alias("term"))
    tf = stored(terms.groupBy("line_id", "field", "term").agg(F.count(F.lit(1)).alias("tf")), "terms")
    df = stored(tf.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df")), "term-lines")
    return (join_common(tf, df, ["field", "term"], "df")
            .select("line_id", "field", "term", F.col("tf").cast("bigint"), F.col("df").cast("bigint"),
                    (F.col("tf") / F.col("df")).alias("weight")))


def uniqueness_report(lines: DataFrame, uniqueness: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per line: the three value scores and sum/mean of term weights per field."""
    names = [n for n, _ in UNIQUENESS_FIELDS]
    scores = (uniqueness.groupBy("line_id").pivot("field", names).agg(F.first("score")))
    term_scores = (weights.groupBy("line_id").pivot("field", names)
                   .agg(F.sum("weight").alias("sum"), F.avg("weight").alias("mean")))
    out = lines.join(scores, "line_id", "left").join(term_scores, "line_id", "left")
    cols = ["line_id", "record_id"] + [F.col(n).cast("double").alias(f"{n}_score") for n in names]
    for n in names:
        cols += [F.coalesce(F.col(f"{n}_sum"), F.lit(0.0)).alias(f"{n}_sum"),
                 F.coalesce(F.col(f"{n}_mean"), F.lit(0.0)).alias(f"{n}_mean")]
    return out.select(*cols)
