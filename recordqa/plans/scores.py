"""Jobs over per-record completeness features: field counts, category scores,
problems and their roll-ups, plus the report sinks of the completeness
analysis."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordqa.functions.plan import compute_once
from recordqa.operators.completeness import (catalog_label, completeness_scores, field_cardinality,
                                             positive_side_counts, problem_catalog, record_report,
                                             side_cardinality, with_completeness_counts,
                                             with_problems, with_scores, with_side_counts)
from recordqa.operators.facets import CODE_COLUMNS, LEGACY_FACETS, facet_record_counts, with_facets
from recordqa.operators.stats import facet_histogram, stats_from_histogram, with_zero_rows
from recordqa.plans.completeness import completeness_statistics, REPORT_COLUMNS
from recordqa.plans.corpus import Corpus
from recordqa.schema import CATEGORY_NAMES, COMPLETENESS_LABELS, FIELD_CATALOG
from recordqa.session import output_dir
from recordqa.sources.files import read_by_group, read_report_csv, write_by_group, write_chunks, \
    write_report_csv

SCORE_COLUMNS = [f"score_{c}" for c in CATEGORY_NAMES]


def scored(corpus: Corpus) -> DataFrame:
    """Coded records with the 125 field counts and the ten category scores."""
    return with_scores(with_completeness_counts(corpus.coded))


def _scores_long(df: DataFrame, keep: list[str]) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"score_{c}").alias("value"))
        for c in CATEGORY_NAMES])))


def field_cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    return field_cardinality(Corpus(spark, base).records)


def completeness_scores_job(spark: SparkSession, base: str) -> DataFrame:
    return completeness_scores(Corpus(spark, base).records)


def problem_catalog_job(spark: SparkSession, base: str) -> DataFrame:
    return problem_catalog(Corpus(spark, base).records)


def record_report_job(spark: SparkSession, base: str) -> DataFrame:
    return record_report(Corpus(spark, base).records)


def side_cardinality_job(spark: SparkSession, base: str) -> DataFrame:
    return side_cardinality(Corpus(spark, base).records)


def features_long(corpus: Corpus, positive_only: bool = True) -> DataFrame:
    """Side-cardinality counts in long form with the record's dimension codes."""
    keep = ["line_id", *CODE_COLUMNS]
    if positive_only:
        long = positive_side_counts(corpus.coded, keep)
    else:
        long = (with_side_counts(corpus.coded)
                .select(*keep, F.inline(F.expr(
                    "transform(side_counts, (v, i) -> named_struct('idx', i, 'value', v))"))))
    return long.select(*keep, catalog_label("idx").alias("field"),
                       F.col("value").cast("bigint").alias("value"))


def features_long_job(spark: SparkSession, base: str) -> DataFrame:
    return features_long(Corpus(spark, base))


def _column_sums(df: DataFrame, array_col: str, labels: list[str]) -> DataFrame:
    """Per array position: label, sum and number of rows above 0, one row per label."""
    exploded = df.select(F.inline(F.expr(
        f"transform({array_col}, (v, i) -> named_struct('pos', i, 'v', v))")))
    sums = exploded.groupBy("pos").agg(F.sum("v").alias("sum"),
                                       F.count_if(F.col("v") > 0).alias("count"),
                                       F.count(F.lit(1)).alias("rows"))
    return sums.select(F.element_at(F.array(*[F.lit(x) for x in labels]),
                                    (F.col("pos") + 1).cast("int")).alias("field"),
                       F.col("sum").cast("bigint").alias("sum"),
                       F.col("count").cast("bigint").alias("count"),
                       F.col("rows").cast("bigint").alias("rows"))


def cardinality_totals_job(spark: SparkSession, base: str) -> DataFrame:
    """Total instances of each completeness field over the corpus."""
    counts = with_completeness_counts(Corpus(spark, base).records)
    return _column_sums(counts, "field_counts", COMPLETENESS_LABELS).select("field", "sum")


def field_frequency_job(spark: SparkSession, base: str) -> DataFrame:
    """Records having each completeness field and their share of the corpus."""
    counts = with_completeness_counts(Corpus(spark, base).records)
    sums = _column_sums(counts, "field_counts", COMPLETENESS_LABELS)
    return sums.select("field", "count", (F.col("count") / F.col("rows")).alias("frequency"))


def mean_scores_job(spark: SparkSession, base: str) -> DataFrame:
    """Corpus mean of each completeness score, rounded to six decimals."""
    s = scored(Corpus(spark, base))
    means = s.agg(*[F.avg(c).alias(c) for c in SCORE_COLUMNS])
    return means.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.round(F.col(f"score_{c}"), 6).alias("mean"))
        for c in CATEGORY_NAMES])))


def group_contribution_job(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset and data provider: score sum over the corpus size, and true mean."""
    s = scored(Corpus(spark, base))
    finest = s.groupBy(*CODE_COLUMNS).agg(F.count(F.lit(1)).alias("_lines"),
                                          *[F.sum(c).alias(c) for c in SCORE_COLUMNS])
    groups = (with_facets(finest, ["c", "d"]).groupBy("facet", "group_id")
              .agg(F.sum("_lines").alias("_lines"), *[F.sum(c).alias(c) for c in SCORE_COLUMNS]))
    # every facet partitions the corpus, so its groups' lines add up to the corpus size
    groups = groups.withColumn("_corpus", F.sum("_lines").over(Window.partitionBy("facet")))
    long = groups.select("facet", "group_id", "_lines", "_corpus", F.inline(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"score_{c}").alias("_sum")) for c in CATEGORY_NAMES])))
    return (long
            .select("facet", "group_id", "field",
                    (F.col("_sum") / F.col("_corpus")).alias("contribution"),
                    (F.col("_sum") / F.col("_lines")).alias("mean")))


def score_spread_job(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset: min, max, range, mean, median and population deviation of each
    score and of the row mean of the ten scores."""
    s = scored(Corpus(spark, base))
    s = s.withColumn("row_mean", sum(F.col(c) for c in SCORE_COLUMNS) / len(SCORE_COLUMNS))
    long = s.select("dataset_code", F.inline(F.array(
        *[F.struct(F.lit(c).alias("field"), F.col(f"score_{c}").alias("value")) for c in CATEGORY_NAMES],
        F.struct(F.lit("row_mean").alias("field"), F.col("row_mean").alias("value")))))
    hist = long.groupBy("dataset_code", "field", "value").agg(F.count(F.lit(1)).alias("count"))
    st = stats_from_histogram(hist, group=["dataset_code", "field"], integral=False)
    return st.select("dataset_code", "field", "min", "max", (F.col("max") - F.col("min")).alias("range"),
                     "mean", F.col("middle_median").alias("median"),
                     F.coalesce(F.col("stddev_pop"), F.lit(0.0)).alias("stddev"))


def field_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Each completeness score overall (dataset_code null) and per dataset."""
    s = scored(Corpus(spark, base))
    long = _scores_long(s, ["dataset_code"])
    per_dataset = long.groupBy("dataset_code", "field", "value").agg(F.count(F.lit(1)).alias("count"))
    overall = (per_dataset.groupBy("field", "value").agg(F.sum("count").alias("count"))
               .withColumn("dataset_code", F.lit(None).cast("int")))
    hist = per_dataset.unionByName(overall)
    st = stats_from_histogram(hist, group=["dataset_code", "field"], integral=False)
    zeros = (hist.filter(F.col("value") == 0)
             .groupBy(F.col("dataset_code").alias("_code"), F.col("field").alias("_field"))
             .agg(F.sum("count").alias("_zeros")))
    # the overall group has no dataset code
    same = F.col("dataset_code").eqNullSafe(F.col("_code")) & (F.col("field") == F.col("_field"))
    return (st.join(zeros, same, "left")
            .select(F.col("dataset_code").cast("int"), "field", "count",
                    F.col("middle_median").alias("median"),
                    (100.0 * F.coalesce(F.col("_zeros"), F.lit(0)) / F.col("count")).alias("zeros_pct"),
                    "mean", "stddev", "min", "max"))


def completeness_legacy_report_job(spark: SparkSession, base: str,
                                   out: str | None = None) -> DataFrame:
    """Mean, min, max and count of scores, flags, counts and problems on facets
    all, c, d and cd, zeros included; also writes the per-record feature table,
    with and without the record id."""
    out = out or output_dir(spark, "completeness-legacy")
    corpus = Corpus(spark, base)
    s = with_problems(scored(corpus))
    idx = list(range(len(COMPLETENESS_LABELS)))
    labels_exists = [f"exists/{x}" for x in COMPLETENESS_LABELS]
    labels_count = [f"count/{x}" for x in COMPLETENESS_LABELS]
    problems = ["long_subjects", "title_is_description", "empty_strings"]
    features = s.select("record_id", "dataset_code", "data_provider_code",
                        *[F.col(c) for c in SCORE_COLUMNS],
                        *[(F.col("field_counts")[i] > 0).cast("int").alias(labels_exists[i]) for i in idx],
                        *[F.col("field_counts")[i].alias(labels_count[i]) for i in idx],
                        *[F.col(p) for p in problems])
    features.write.parquet(os.path.join(out, "record_features"))
    feats = spark.read.parquet(os.path.join(out, "record_features")).drop("record_id")
    feats.write.parquet(os.path.join(out, "features"))
    fields = ([f"score/{c}" for c in CATEGORY_NAMES] + labels_exists + labels_count
              + [f"problem/{p}" for p in problems])
    columns = SCORE_COLUMNS + labels_exists + labels_count + problems
    values = F.filter(F.array(*[
        F.struct(F.lit(f).alias("field"), F.col(f"`{c}`").cast("double").alias("value"))
        for f, c in zip(fields, columns)]), lambda x: x["value"] != 0)
    coded = feats.withColumn("provider_code", F.lit(0)).withColumn("country_code", F.lit(0)) \
        .withColumn("language_code", F.lit(0))
    pos = facet_histogram(coded.select(*CODE_COLUMNS, F.inline(values)), LEGACY_FACETS)
    groups = facet_record_counts(coded, LEGACY_FACETS)
    hist = with_zero_rows(pos, groups, fields)
    st = stats_from_histogram(hist, integral=False)
    return st.select("facet", "group_id", "field", "count", "mean", "min", "max")


def dataset_problem_rates_job(spark: SparkSession, base: str) -> DataFrame:
    """Per dataset: records showing each catalogued problem, and their shares."""
    p = with_problems(Corpus(spark, base).coded)
    g = p.groupBy("dataset_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("long_subjects") > 0).alias("long_subject_records"),
        F.count_if(F.col("title_is_description") == 1).alias("title_is_description_records"),
        F.count_if(F.col("empty_strings") > 0).alias("empty_string_records"))
    return g.select("dataset_code", "records", "long_subject_records",
                    "title_is_description_records", "empty_string_records",
                    (F.col("long_subject_records") / F.col("records")).alias("long_subject_share"),
                    (F.col("title_is_description_records") / F.col("records"))
                    .alias("title_is_description_share"),
                    (F.col("empty_string_records") / F.col("records")).alias("empty_string_share"))


def facet_intersections_job(spark: SparkSession, base: str) -> DataFrame:
    """Records with a provider proxy for every ordered pair and triple of
    dataset (c), data provider (d) and provider (p)."""
    coded = Corpus(spark, base).coded
    has_proxy = F.expr("exists(entities, e -> e.type = 'Proxy' AND e.side = 'provider')")
    finest = (coded.groupBy(*CODE_COLUMNS[:3]).agg(F.count_if(has_proxy).alias("count"))
              .filter(F.col("count") > 0))
    key = {"c": "dataset_code", "d": "data_provider_code", "p": "provider_code"}
    orders = ["cd", "dc", "cp", "pc", "pd", "dp", "cdp", "cpd", "dcp", "dpc", "pcd", "pdc"]
    paths = F.array(*[F.struct(F.lit("-".join(o)).alias("path"),
                               F.concat_ws("-", *[F.col(key[k]).cast("string") for k in o]).alias("group_id"))
                      for o in orders])
    return (finest.select("count", F.explode(paths).alias("x"))
            .groupBy("x.path", "x.group_id").agg(F.sum("count").cast("bigint").alias("count"))
            .select("path", "group_id", "count"))


def approx_group_medians_job(spark: SparkSession, base: str) -> DataFrame:
    """Lower median of positive counts per facet group and field.

    Computed exactly from the pre-aggregated value histogram, which is already
    bounded by the number of distinct count values, so the estimate has no
    rank error at all.
    """
    stats = completeness_statistics(Corpus(spark, base))
    return stats.select("facet", "group_id", "field", "count",
                        F.col("median").alias("median_estimate"))


def approx_distinct_values_job(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Per dataset and descriptive field: records with a value and an estimate of
    distinct values (HyperLogLog++, mergeable partial sketches)."""
    fields = {"dc:title": "dc:title", "dc:description": "dc:description",
              "dc:subject": "dc:subject", "dc:creator": "dc:creator"}
    coded = compute_once(Corpus(spark, base).coded, {
        "_pp": "try_element_at(filter(entities, e -> e.type = 'Proxy' AND e.side = 'provider'), 1)"},
        keep=["dataset_code", "line_id"])
    per_field = coded.select("dataset_code", "line_id", F.inline(F.array(*[
        F.struct(F.lit(name).alias("field"),
                 F.expr(f"filter(transform(coalesce(_pp.fields['{f}'], array()), i -> i.value), "
                        f"v -> v IS NOT NULL)").alias("values"))
        for name, f in fields.items()]))).filter(F.size("values") > 0)
    # each line's first value marks the line, so one aggregation counts both
    values = per_field.select("dataset_code", "field", F.inline(F.expr(
        "transform(values, (v, i) -> named_struct('value', v, 'first', i = 0))")))
    return (values.groupBy("dataset_code", "field")
            .agg(F.count_if("first").alias("records"),
                 F.approx_count_distinct("value", rsd).alias("distinct_estimate")))


REPORT_SCHEMA = T.StructType([
    T.StructField("facet", T.StringType()), T.StructField("group_id", T.StringType()),
    T.StructField("field", T.StringType()), T.StructField("count", T.LongType()),
    T.StructField("sum", T.LongType()), T.StructField("mean", T.DoubleType()),
    T.StructField("min", T.LongType()), T.StructField("max", T.LongType()),
    T.StructField("stddev", T.DoubleType()), T.StructField("median", T.LongType())])


def report_csv_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the completeness report as one ordered CSV file and read it back."""
    out = out or output_dir(spark, "report-csv")
    write_report_csv(completeness_statistics(Corpus(spark, base)), out)
    back = read_report_csv(spark, out, REPORT_SCHEMA)
    return back.select("line_no", *REPORT_COLUMNS)


def group_folders_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the completeness report per facet and group; count rows per folder."""
    out = out or output_dir(spark, "report-groups")
    write_by_group(completeness_statistics(Corpus(spark, base)), out)
    back = read_by_group(spark, out, REPORT_SCHEMA)
    return (back.groupBy(F.col("facet").cast("string").alias("facet"),
                         F.col("group_id").cast("string").alias("group_id"))
            .agg(F.count(F.lit(1)).alias("rows")))


def chunked_export_job(spark: SparkSession, base: str, rows_per_file: int = 1_000_000,
                       out: str | None = None) -> DataFrame:
    """Write the wide side-cardinality table in files of at most ``rows_per_file`` rows."""
    out = out or output_dir(spark, "side-features")
    wide = with_side_counts(Corpus(spark, base).records).select(
        "line_id", "record_id",
        *[F.col("side_counts")[i].alias(f) for i, f in enumerate(FIELD_CATALOG)])
    return write_chunks(wide, out, rows_per_file)


def field_report_json_job(spark: SparkSession, base: str) -> DataFrame:
    """One JSON document per group: its report rows in field-catalog order."""
    stats = completeness_statistics(Corpus(spark, base))
    index = F.element_at(F.create_map(*[x for i, f in enumerate(FIELD_CATALOG)
                                        for x in (F.lit(f), F.lit(i))]), F.col("field"))
    rows = stats.withColumn("_idx", index)
    docs = rows.groupBy("facet", "group_id").agg(F.array_sort(F.collect_list(F.struct(
        "_idx", "field", "count", "sum", "mean", "min", "max", "stddev", "median"))).alias("rows"))
    body = F.transform("rows", lambda r: r.dropFields("_idx"))
    return docs.select("facet", "group_id",
                       F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))
