"""Language tags of field instances, and their distribution over groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordqa.functions.plan import compute_once
from recordqa.functions.spans import stored
from recordqa.functions.sql import lit
from recordqa.operators.facets import CODE_COLUMNS, with_facets
from recordqa.schema import LANGUAGE_FIELDS

# Codes used in place of a language tag.
NO_LANGUAGE = "_0"
NO_INSTANCE = "_1"
RESOURCE = "_2"
CODE_LABELS = {NO_LANGUAGE: "no language", NO_INSTANCE: "no field instance", RESOURCE: "resource"}


def _tag_arrays_expr() -> str:
    """Array of (field label, tags of all its instances) for the 77 fields."""
    parts = []
    for type_, field in LANGUAGE_FIELDS:
        inst = (f"flatten(transform(_lt_{type_}, e -> coalesce(e.fields[{lit(field)}], array())))")
        tags = (f"transform({inst}, i -> coalesce(i.lang, CASE WHEN i.resource IS NOT NULL "
                f"THEN {lit(RESOURCE)} ELSE {lit(NO_LANGUAGE)} END))")
        parts.append(f"named_struct('field', {lit(type_ + '/' + field)}, 'tags', {tags})")
    return "array(" + ", ".join(parts) + ")"


def _with_type_lists(records: DataFrame) -> DataFrame:
    return compute_once(records, {f"_lt_{t}": f"filter(entities, e -> e.type = {lit(t)})"
                                  for t in sorted({t for t, _ in LANGUAGE_FIELDS})})


def _field_tag_counts_expr() -> str:
    """Per language field: (field, pairs) with pairs = (tag, n) in tag order."""
    return (f"transform({_tag_arrays_expr()}, x -> named_struct('field', x.field, 'pairs', "
            f"CASE WHEN size(x.tags) = 0 THEN array(named_struct('tag', {lit(NO_INSTANCE)}, "
            f"'n', CAST(1 AS BIGINT))) ELSE transform(array_sort(array_distinct(x.tags)), "
            f"t -> named_struct('tag', t, 'n', CAST(size(filter(x.tags, y -> y = t)) AS BIGINT))) END))")


def language_tags(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per record, language field and tag: the number of instances with the tag.

    A field without instances gives one row with tag ``_1`` and n 1.
    """
    keep = keep or []
    counted = (f"flatten(transform({_field_tag_counts_expr()}, x -> transform(x.pairs, "
               f"p -> named_struct('field', x.field, 'tag', p.tag, 'n', p.n))))")
    return _with_type_lists(records).select("line_id", *keep, F.inline(F.expr(counted)))



def record_tag_totals(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Per record and language tag: the record's literals with that tag, over all
    language fields.

    Only real tags count; instances without a tag, links and absent fields are
    left out.  The sum runs inside each record, so a record gives one row per
    tag without a shuffle.
    """
    keep = keep or []
    codes = ", ".join(lit(c) for c in CODE_LABELS)
    pairs = (f"filter(flatten(transform({_field_tag_counts_expr()}, x -> x.pairs)), "
             f"p -> NOT array_contains(array({codes}), p.tag))")
    totals = (f"transform(array_distinct(transform(_pairs, p -> p.tag)), t -> named_struct("
              f"'tag', t, 'n', aggregate(filter(_pairs, p -> p.tag = t), CAST(0 AS BIGINT), "
              f"(acc, p) -> acc + p.n)))")
    return (_with_type_lists(records)
            .select("line_id", *keep, F.expr(pairs).alias("_pairs"))
            .select("line_id", *keep, F.inline(F.expr(totals))))


def language_share_by_dataset(records: DataFrame) -> DataFrame:
    """Per dataset and language tag: records carrying the tag, their literals with
    it, and its share of all tagged literals of the dataset.

    The per-record totals are reduced with partial aggregation before the
    shuffle, so a dataset holding most records still sends one row per task
    and tag; the share is a window over the reduced (dataset, tag) rows.
    """
    per_record = record_tag_totals(records, keep=["dataset_code"])
    per_tag = (per_record.groupBy("dataset_code", "tag")
               .agg(F.count(F.lit(1)).alias("records"), F.sum("n").alias("literals")))
    dataset_total = F.sum("literals").over(Window.partitionBy("dataset_code"))
    return per_tag.select(
        F.col("dataset_code").cast("int"), "tag", F.col("records").cast("bigint"),
        F.col("literals").cast("bigint"),
        (F.col("literals") / dataset_total).cast("double").alias("share"))


def language_cells_of_records(records: DataFrame) -> DataFrame:
    """(line_id, field, cell) computed inside each record, without a shuffle."""
    cells = (f"transform({_field_tag_counts_expr()}, x -> named_struct('field', x.field, "
             f"'cell', array_join(transform(x.pairs, p -> concat(p.tag, ':', CAST(p.n AS STRING))), ';')))")
    return _with_type_lists(records).select("line_id", F.inline(F.expr(cells)))


def language_distribution(tags: DataFrame, facets: list[str] | None = None) -> DataFrame:
    """Per facet group, field and tag: occurrences (sum of n) and records.

    ``tags`` holds (line_id, codes..., field, tag, n).  Adds field ``all`` per
    group and tag, whose records count (line, field) pairs.
    """
    finest = (tags.groupBy(*CODE_COLUMNS, "field", "tag")
              .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("records")))
    # stored, as both parts of the result are taken from it: so the records are read once
    per_field = stored(with_facets(finest, facets)
                       .groupBy("facet", "group_id", "field", "tag")
                       .agg(F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records")), "language-counts")
    all_fields = (per_field.groupBy("facet", "group_id", "tag")
                  .agg(F.sum("occurrences").alias("occurrences"), F.sum("records").alias("records"))
                  .withColumn("field", F.lit("all")))
    return per_field.unionByName(all_fields).select(
        "facet", "group_id", "field", "tag", F.col("occurrences").cast("bigint"),
        F.col("records").cast("bigint"))


def language_cells(tags: DataFrame) -> DataFrame:
    """(line_id, field, cell): each field's 'tag:n' pairs joined by ';' in tag order."""
    pairs = F.array_sort(F.collect_list(F.struct("tag", "n")))
    return (tags.groupBy("line_id", "field")
            .agg(F.array_join(F.transform(pairs, lambda p: F.concat(
                p["tag"], F.lit(":"), p["n"].cast("string"))), ";").alias("cell")))


def cells_to_long(cells: DataFrame, missing: str = "-1") -> DataFrame:
    """Expand 'tag:n;tag:n' cells into (line_id, field, tag, n), skipping missing cells.

    Splits at ';' and at the last ':' of each pair; a repeated tag gives two rows.
    """
    pairs = (cells.filter(F.col("cell") != missing)
             .select("line_id", "field", F.explode(F.split("cell", ";")).alias("pair"))
             .filter(F.col("pair") != ""))
    return pairs.select(
        "line_id", "field",
        F.regexp_extract("pair", r"^(.*):([^:]*)$", 1).alias("tag"),
        F.regexp_extract("pair", r"^(.*):([^:]*)$", 2).cast("bigint").alias("n"))


def languages_by_collection(tags: DataFrame) -> DataFrame:
    """Per dataset and per data provider: field -> tag -> occurrences."""
    finest = tags.groupBy(*CODE_COLUMNS, "field", "tag").agg(F.sum("n").alias("n"))
    per_tag = (with_facets(finest, ["c", "d"])
               .groupBy("facet", "group_id", "field", "tag").agg(F.sum("n").alias("n")))
    per_field = (per_tag.groupBy("facet", "group_id", "field")
                 .agg(F.map_from_entries(F.collect_list(F.struct("tag", F.col("n").cast("bigint"))))
                      .alias("tags")))
    return (per_field.groupBy("facet", "group_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "tags"))).alias("fields")))


def language_report_json(distribution: DataFrame) -> DataFrame:
    """One JSON document per group: field -> [aggregated entry, tags by falling count]."""
    label = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in CODE_LABELS.items() for x in (F.lit(k), F.lit(v))]),
                     F.col("tag")), F.col("tag"))
    per_field = (distribution.groupBy("facet", "group_id", "field")
                 .agg(F.sum("occurrences").alias("_occ"), F.sum("records").alias("_rec"),
                      F.collect_list(F.struct(F.col("tag").alias("language"), label.alias("label"),
                                              "occurrences", "records")).alias("_tags")))
    ordered = F.expr(
        "array_sort(_tags, (a, b) -> CASE WHEN a.occurrences > b.occurrences THEN -1 "
        "WHEN a.occurrences < b.occurrences THEN 1 WHEN a.language < b.language THEN -1 "
        "WHEN a.language > b.language THEN 1 ELSE 0 END)")
    entries = F.concat(
        F.array(F.struct(F.lit("aggregated").alias("language"), F.lit(None).cast("string").alias("label"),
                         F.col("_occ").cast("bigint").alias("occurrences"),
                         F.col("_rec").cast("bigint").alias("records"))),
        ordered)
    docs = (per_field.select("facet", "group_id", "field", entries.alias("entries"))
            .groupBy("facet", "group_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("field", "entries"))).alias("doc")))
    return docs.select("facet", "group_id", F.to_json("doc", {"ignoreNullFields": "true"}).alias("json"))
