"""Field statistics, medians and histograms over facet groups.

Every statistic is derived from a value histogram: rows are first reduced to
(finest dimension codes, field, value, count) with map-side partial
aggregation, then fanned out to the facets and merged.  Counts, sums, means,
deviations, both medians and the bins all come from that small table, so a hot
dataset or the ``all`` group never gathers its raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordqa.operators.facets import CODE_COLUMNS, with_facets

GROUP = ["facet", "group_id", "field"]


def value_counts(long: DataFrame, field_col: str = "field", value_col: str = "value",
                 keys: list[str] | None = None) -> DataFrame:
    """(keys..., field, value, count) at the finest grain."""
    keys = CODE_COLUMNS if keys is None else keys
    return (long.groupBy(*keys, F.col(field_col).alias("field"), F.col(value_col).alias("value"))
            .agg(F.count(F.lit(1)).alias("count")))


def facet_histogram(long: DataFrame, facets: list[str] | None = None,
                    field_col: str = "field", value_col: str = "value") -> DataFrame:
    """(facet, group_id, field, value, count): how many rows have each value."""
    finest = value_counts(long, field_col, value_col)
    return (with_facets(finest, facets)
            .groupBy("facet", "group_id", "field", "value")
            .agg(F.sum("count").alias("count")))


def with_running_counts(hist: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Add ``start``/``end`` (running counts in ascending value order) and ``n``."""
    whole = Window.partitionBy(*group)
    running = whole.orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (hist.withColumn("end", F.sum("count").over(running))
            .withColumn("start", F.col("end") - F.col("count"))
            .withColumn("n", F.sum("count").over(whole))
            .withColumn("_total", F.sum(F.col("value") * F.col("count")).over(whole)))


def stats_from_histogram(hist: DataFrame, group: list[str] = GROUP,
                         integral: bool = True) -> DataFrame:
    """Count, sum, mean, min, max, sample deviation and both medians per group.

    ``median`` is the lower median (value at rank ceil(n/2)); ``middle_median``
    averages the middle pair for an even count.  The deviation uses centred
    sums around the group mean, weighted by counts.
    """
    h = with_running_counts(hist, group)
    h = h.withColumn("_mean", F.col("_total") / F.col("n"))
    r1 = F.floor((F.col("n") + 1) / 2)
    r2 = F.floor(F.col("n") / 2) + 1
    value_type = "bigint" if integral else "double"
    out = h.groupBy(*group).agg(
        F.first("n").alias("count"),
        F.first("_total").alias("sum"),
        F.first("_mean").alias("mean"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum(F.col("count") * F.pow(F.col("value") - F.col("_mean"), 2)).alias("_ss"),
        F.min(F.when(2 * F.col("end") >= F.col("n"), F.col("value"))).alias("median"),
        F.min(F.when(F.col("end") >= r1, F.col("value"))).alias("_m1"),
        F.min(F.when(F.col("end") >= r2, F.col("value"))).alias("_m2"),
    )
    return out.select(
        *group,
        F.col("count").cast("bigint").alias("count"),
        F.col("sum").cast(value_type).alias("sum"),
        F.col("mean").cast("double").alias("mean"),
        F.col("min").cast(value_type).alias("min"),
        F.col("max").cast(value_type).alias("max"),
        F.when(F.col("count") > 1, F.sqrt(F.col("_ss") / (F.col("count") - 1)))
        .cast("double").alias("stddev"),
        F.col("median").cast(value_type).alias("median"),
        ((F.col("_m1") + F.col("_m2")) / 2).cast("double").alias("middle_median"),
        F.sqrt(F.col("_ss") / F.col("count")).cast("double").alias("stddev_pop"),
    )


def cumulative_histogram(hist: DataFrame, group: list[str] = GROUP) -> DataFrame:
    """Each histogram row with the running counts up to it (start, end)."""
    return (with_running_counts(hist, group)
            .select(*group, "value", "count", "start", "end"))


def binned_histogram(hist: DataFrame, group: list[str] = GROUP, max_bins: int = 10) -> DataFrame:
    """Reduce a value histogram to at most ``max_bins`` equal-width bins.

    With ``max_bins`` or fewer distinct values each value is a bin.  Otherwise a
    smallest value of 0 gets a bin alone and ``max_bins - 1`` bins cover the
    rest; edges are ``e[j] = j * ((max - min) / k) + min`` with ``e[k] = max``,
    and a value's bin is the number of inner edges at or below it.  Filled bins
    report their observed bounds, empty bins their edges.

    One window pass gives each group's shape, one aggregation the filled bins
    (at most ``max_bins + 1`` per group, all on the window's partitioning), and
    the output bins of a group are assembled from that short list.
    """
    whole = Window.partitionBy(*group)
    h = (hist
         .withColumn("_d", F.count(F.lit(1)).over(whole))
         .withColumn("_min", F.min("value").over(whole))
         .withColumn("_max", F.max("value").over(whole))
         .withColumn("_min_nz", F.min(F.when(F.col("value") != 0, F.col("value"))).over(whole)))
    h = (h.withColumn("_binned", F.col("_d") > max_bins)
         .withColumn("_zero_bin", F.col("_binned") & (F.col("_min") == 0))
         .withColumn("_k", F.when(F.col("_zero_bin"), max_bins - 1).otherwise(max_bins))
         .withColumn("_lo", F.when(F.col("_zero_bin"), F.col("_min_nz")).otherwise(F.col("_min")))
         .withColumn("_width", (F.col("_max") - F.col("_lo")).cast("double") / F.col("_k")))
    edge_count = F.expr("size(filter(sequence(1, _k - 1), j -> j * _width + _lo <= value))")
    # bin key: the value itself for few values, else the bin number (-1 for the zero bin)
    key = (F.when(~F.col("_binned"), F.col("value").cast("double"))
           .when(F.col("_zero_bin") & (F.col("value") == 0), F.lit(-1.0))
           .otherwise(edge_count.cast("double")))
    shape = ["_binned", "_zero_bin", "_k", "_lo", "_width", "_max"]
    filled = (h.withColumn("_key", key)
              .groupBy(*group, "_key", *shape)
              .agg(F.min("value").cast("double").alias("low"), F.max("value").cast("double").alias("high"),
                   F.sum("count").alias("count")))
    per_group = (filled.groupBy(*group, *shape)
                 .agg(F.array_sort(F.collect_list(F.struct("_key", "low", "high", "count"))).alias("_filled")))
    assemble = F.expr(
        "CASE WHEN NOT _binned THEN _filled ELSE concat("
        "filter(_filled, b -> b._key = -1), "
        "transform(sequence(0, _k - 1), j -> coalesce("
        "  try_element_at(filter(_filled, b -> b._key = j), 1), "
        "  named_struct('_key', CAST(j AS DOUBLE), 'low', j * _width + _lo, "
        "               'high', CASE WHEN j + 1 = _k THEN CAST(_max AS DOUBLE) ELSE (j + 1) * _width + _lo END, "
        "               'count', CAST(0 AS BIGINT))))) END")
    return (per_group.select(*group, F.posexplode(assemble).alias("bin", "b"))
            .select(*group, F.col("bin").cast("int"), F.col("b.low").alias("low"),
                    F.col("b.high").alias("high"), F.col("b.count").cast("bigint").alias("count")))


def with_zero_rows(pos_hist: DataFrame, group_counts: DataFrame, fields: list[str]) -> DataFrame:
    """Complete a histogram of positive values with each field's zero row.

    ``group_counts`` holds (facet, group_id, records).  Every field appears in
    every group; its zero count is the group's records minus its positive
    counts.
    """
    grid = group_counts.select("facet", "group_id", "records",
                               F.explode(F.array(*[F.lit(f) for f in fields])).alias("field"))
    positives = pos_hist.groupBy(*GROUP).agg(F.sum("count").alias("_pos"))
    zeros = (grid.join(positives, GROUP, "left")
             .select(*GROUP, F.lit(0).cast(pos_hist.schema["value"].dataType).alias("value"),
                     (F.col("records") - F.coalesce(F.col("_pos"), F.lit(0))).alias("count"))
             .filter(F.col("count") > 0))
    return pos_hist.select(*GROUP, "value", "count").unionByName(zeros)
