"""Writers (and read-back helpers) for feature tables and reports.

Reports are small (groups x fields) and some consumers want them as one
ordered CSV file; feature tables are as large as the corpus and are written
in parallel, optionally in files of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recordqa.operators.facets import CODE_COLUMNS
from recordqa.schema import FIELD_CATALOG
from recordqa.sources.fs import list_files


def with_position(df: DataFrame, name: str = "position") -> DataFrame:
    """Add a 0-based position following the DataFrame's current row order.

    Works like ``zipWithIndex``: rows are numbered within their partition and
    shifted by the sizes of the earlier partitions, so no single task has to
    see all rows.
    """
    tagged = (df.withColumn("_part", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = tagged.withColumn("_in_part", F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"))
    out = (tagged.join(F.broadcast(offsets), "_part", "left")
           .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_in_part"))
           .drop("_part", "_mono", "_in_part", "_offset"))
    return out


def write_report_csv(report: DataFrame, path: str) -> str:
    """Write a statistics report as one CSV file with a header.

    Rows are sorted by facet, group id and the field's catalog position inside
    the one task that writes the file, so their order does not depend on where
    shuffled data lies.  Returns the file's path.
    """
    index = {f: i for i, f in enumerate(FIELD_CATALOG)}
    idx = F.element_at(F.create_map(*[x for f, i in index.items() for x in (F.lit(f), F.lit(i))]),
                       F.col("field"))
    (report.withColumn("_idx", idx)
     .repartition(1)
     .sortWithinPartitions("facet", "group_id", "_idx")
     .drop("_idx")
     .write.option("header", True).csv(path))
    return single_csv_file(report.sparkSession, path)


# Text of any kind survives: quotes are doubled, backslashes are plain characters,
# blanks stay, and an empty text is written as "", a null as nothing.  On reading,
# a null value that no text has keeps the two apart.
EXACT_CSV = {"header": True, "escape": '"', "multiLine": True,
             "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_ordered_csv(report: DataFrame, path: str, order: list[F.Column]) -> str:
    """Write a report as one CSV file with a header, its lines in the given order.

    One task writes the file, so this is for reports that people read; sorting
    spills to disk if need be.  Returns the file's path.
    """
    keys = [k.alias(f"_key{i}") for i, k in enumerate(order)]
    names = [f"_key{i}" for i in range(len(order))]
    (report.select("*", *keys).repartition(1).sortWithinPartitions(*names).drop(*names)
     .write.options(**EXACT_CSV).csv(path))
    return single_csv_file(report.sparkSession, path)


def read_ordered_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read such a file back with ``line_no``, the position (from 1) after the header."""
    rows = spark.read.schema(schema).options(**EXACT_CSV).option("nullValue", "\0").csv(path)
    return rows.withColumn("line_no", F.monotonically_increasing_id() + 1)


def single_csv_file(spark: SparkSession, path: str) -> str:
    files = list_files(spark, path, ".csv")
    if len(files) != 1:
        raise RuntimeError(f"expected one CSV file in {path}, found {len(files)}")
    return files[0]


def read_report_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report CSV back with ``line_no``: 1-based line position after the header."""
    df = spark.read.schema(schema).option("header", True).csv(path)
    return with_position(df, "line_no").withColumn("line_no", F.col("line_no") + 1)


def write_by_group(report: DataFrame, path: str, fmt: str = "csv") -> None:
    """Write a report into one folder per facet and group (CSV with a header by default).

    Rows are first hash-partitioned by (facet, group_id) so each group's folder
    gets its rows from one task, in one file.  The cost is creating files and
    folders, not moving rows, so the writers are several tasks per core:
    a task waiting on the file system leaves its core to another.
    """
    # an explicit partition count keeps adaptive execution from merging the
    # writers into one task
    parts = 4 * report.sparkSession.sparkContext.defaultParallelism
    writer = (report.repartition(parts, "facet", "group_id")
              .write.partitionBy("facet", "group_id").format(fmt))
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)


def read_by_group(spark: SparkSession, path: str, schema: T.StructType | None = None,
                  fmt: str = "csv") -> DataFrame:
    """Read back a per-group folder tree; facet and group_id stay strings."""
    reader = spark.read.option("basePath", path).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_side_features(coded: DataFrame, path: str) -> None:
    """Write the wide per-record side-cardinality table (5 codes, 224 counts),
    without the record id, as Parquet."""
    from recordqa.operators.completeness import with_side_counts
    wide = with_side_counts(coded).select(
        *CODE_COLUMNS, *[F.col("side_counts")[i].alias(f) for i, f in enumerate(FIELD_CATALOG)])
    wide.write.parquet(path)


def write_chunks(df: DataFrame, path: str, rows_per_file: int) -> DataFrame:
    """Write ``df`` as Parquet files of at most ``rows_per_file`` rows each.

    Returns one row per written file with its row count.
    """
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    spark = df.sparkSession
    return (spark.read.parquet(path)
            .groupBy(F.input_file_name().alias("file"))
            .agg(F.count(F.lit(1)).alias("rows")))


def number_text(col: F.Column, integral: bool = False) -> F.Column:
    """A number as CSV text without trailing zeros after the point; -1 for null."""
    if integral:
        text = col.cast("string")
    else:
        whole = (col == F.floor(col)) & (F.abs(col) < 1e15)
        text = F.when(whole, F.floor(col).cast("bigint").cast("string")).otherwise(col.cast("string"))
    return F.coalesce(text, F.lit("-1"))


def write_feature_csv(df: DataFrame, path: str, header_path: str) -> list[str]:
    """Write a feature table as headerless CSV plus a separate header file.

    Missing values become -1 and numbers lose trailing zeros.  The header file
    is one line naming the columns in order.  Returns the column names.
    """
    cols = df.columns
    def text(c):
        typ = df.schema[c].dataType
        if isinstance(typ, T.StringType):
            return F.col(f"`{c}`")
        return number_text(F.col(f"`{c}`"), isinstance(typ, T.IntegralType)).alias(c)
    text_cols = [text(c) for c in cols]
    df.select(*text_cols).write.option("header", False).csv(path)
    spark = df.sparkSession
    (spark.createDataFrame([(",".join(cols),)], "value string").coalesce(1)
     .write.text(header_path))
    return cols


def read_feature_header(spark: SparkSession, header_path: str) -> list[str]:
    """Column names from a header file written by :func:`write_feature_csv`."""
    first = spark.read.text(header_path).first()
    return first["value"].split(",") if first else []


def read_feature_csv(spark: SparkSession, path: str, columns: list[str],
                     types: dict[str, str]) -> DataFrame:
    """Read headerless feature CSV, naming columns by position; -1 becomes null."""
    schema = T.StructType([T.StructField(c, T._parse_datatype_string(types.get(c, "double")))
                           for c in columns])
    return spark.read.schema(schema).option("header", False).option("nullValue", "-1").csv(path)
