"""Helpers the text operators share: vectorised per-text columns and fixed splits."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.session import checkpoint_dir

# Rows and bytes of texts that a Python worker gets at a time.
BATCH_LIMITS = {"spark.sql.execution.arrow.maxRecordsPerBatch": 1000, "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20}


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in small batches, so that few texts and results are in memory at once.

    Lower limits of the session stay if they are plain numbers.
    """
    for name, most in BATCH_LIMITS.items():
        now = spark.conf.get(name).rstrip("b")
        if not now.isdecimal() or not 0 < int(now) <= most:
            spark.conf.set(name, str(most))


def per_text(make: Callable[[], Callable[[pd.Series], pd.DataFrame]], schema: str) -> Callable[..., Column]:
    """A struct column computed from batches of a text column.

    ``make`` runs once per task and returns the function that turns a batch of
    texts into one row of results each.  The column counts as nondeterministic
    so that the optimizer never evaluates it a second time inside a filter.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        work = make()
        for texts in batches:
            yield work(texts)

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(run, schema).asNondeterministic()


def utf8(column: str = "text") -> Column:
    """The column's text as UTF-8 bytes; null counts as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def remainder(column: str, modulus: int) -> Column:
    """crc32 of the value written as text, modulo ``modulus``; null counts as ''."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % modulus


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder under the shared checkpoint folder and read it back.

    Later steps read the files, so a lost executor costs only its running tasks.
    """
    spark: SparkSession = df.sparkSession
    path = os.path.join(checkpoint_dir(spark), "recordqa-llm", f"{name}-{uuid.uuid4().hex[:12]}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
