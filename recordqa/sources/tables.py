"""Access to the input tables of a corpus version stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in the corpus folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table of a corpus folder."""
    return spark.read.parquet(table_path(base, name))
