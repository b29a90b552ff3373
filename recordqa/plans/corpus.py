"""One corpus version: its input tables and the shared intermediate tables.

Jobs start from a :class:`Corpus`.  Each property is a lazily built
DataFrame; nothing runs until a job writes or returns a result.  Jobs that
feed several outputs call :meth:`Corpus.materialize` once, which writes the
canonical records to the shared checkpoint folder and reads them back, so the
JSON is parsed once and lineage stays short.
"""

from __future__ import annotations

import os
import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.operators.dimensions import CODE_COLUMNS, add_codes, dimension_names
from recordqa.operators.normalize import read_records
from recordqa.schema import DIMENSIONS
from recordqa.session import checkpoint_dir, prepare
from recordqa.sources.lines import parse_lines, reason_expr, rejected_lines, valid_lines
from recordqa.sources.tables import read_table


class Corpus:
    """Input tables and derived record tables of one corpus folder."""

    def __init__(self, spark: SparkSession, base: str, lines: DataFrame | None = None):
        self.spark = prepare(spark)
        self.base = base
        self._lines = lines
        self._records_override: DataFrame | None = None
        self._rejected_override: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def lines(self) -> DataFrame:
        lines = self._lines if self._lines is not None else self.table("record_lines")
        return spread(lines)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_lines(self.lines)

    @property
    def rejected(self) -> DataFrame:
        """Lines that are not one JSON object, with the reason."""
        if self._rejected_override is not None:
            return self._rejected_override
        return rejected_lines(self.parsed)

    @cached_property
    def valid(self) -> DataFrame:
        return valid_lines(self.parsed)

    @cached_property
    def dictionary(self) -> DataFrame:
        return self.table("dimension_codes")

    @property
    def records(self) -> DataFrame:
        """Canonical records: line_id, record_id, dialect, dataset_name, entities,
        plus file and loaded_at of the line."""
        if self._records_override is not None:
            return self._records_override
        return read_records(self.lines, keep=["file", "loaded_at"]).where("valid").drop("valid")

    @property
    def coded(self) -> DataFrame:
        """Records with their five dimension names and codes."""
        if self._records_override is not None:
            return self._records_override
        return add_codes(dimension_names(self.records), self.dictionary)

    def materialize(self) -> "Corpus":
        """Parse every line once, write coded records and rejected lines together
        to the shared folder, and read both back from there."""
        if self._records_override is not None:
            return self
        path = os.path.join(checkpoint_dir(self.spark), "recordqa-records", uuid.uuid4().hex)
        lines = self.lines.withColumn("reason", reason_expr())
        everything = add_codes(dimension_names(
            read_records(lines, keep=["file", "loaded_at", "line_no", "reason"])), self.dictionary)
        everything.write.mode("errorifexists").parquet(path)
        stored = self.spark.read.parquet(path)
        self._records_override = stored.filter(F.col("valid")).drop("valid", "reason", "line_no")
        self._rejected_override = (stored.filter(~F.col("valid"))
                                   .select("line_id", "file", "line_no", "reason"))
        return self

    def codes_only(self) -> DataFrame:
        """line_id with the five codes (for joining measurements to groups)."""
        return self.coded.select("line_id", *CODE_COLUMNS)


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan over all cores when it yields fewer splits than cores.

    Parsing JSON dominates the cost, and a small input stored as one Parquet row
    group would otherwise be parsed by one task.  Large inputs already have many
    splits and are left alone, so they never pay for an extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
