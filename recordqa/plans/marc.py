"""Library-record completeness job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.marc import marc_completeness
from recordqa.plans.corpus import spread
from recordqa.schema import MARC_FIELDS
from recordqa.session import output_dir
from recordqa.sources.files import write_feature_csv
from recordqa.sources.lines import parse_lines, valid_lines
from recordqa.sources.tables import read_table


def marc_completeness_job(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Per library record: id, completeness and field counts; unparsable lines are
    skipped.  Writes the features as headerless CSV with a separate header."""
    out = out or output_dir(spark, "marc")
    lines = spread(read_table(spark, base, "marc_lines"))
    result = marc_completeness(valid_lines(parse_lines(lines)))
    path = os.path.join(out, "features")
    result.write.parquet(path)
    result = spark.read.parquet(path)
    wide = result.select("line_id", "record_id", "completeness",
                         *[F.col("counts")[i].alias(f) for i, f in enumerate(MARC_FIELDS)])
    write_feature_csv(wide, os.path.join(out, "csv"), os.path.join(out, "header"))
    return result
