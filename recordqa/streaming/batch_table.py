"""A table with one row per key that the batches of a stream keep up to date."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.functions.spans import stored
from recordqa.sources.fs import delete_folder, exists, list_dirs


class BatchTable:
    """Rows lie in buckets by a hash of their key, and a batch writes those it changes anew.

    Each batch has its own folder, which counts once its write has finished; a
    bucket's rows are those of the last such batch that has it.  A batch that runs
    again after a restart starts from what was there before it, so nothing is
    counted twice.  Reading takes one folder per bucket, however many batches there
    were.  Folders of this run that later batches have replaced are deleted one
    batch later; those of earlier runs are left.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: list[str], buckets: int = 64) -> None:
        self.spark, self.path, self.schema, self.key, self.buckets = spark, path, schema, key, buckets
        self._own: set[str] = set()
        self._replaced: list[str] = []

    def _folders(self, before: int | None = None) -> dict[int, str]:
        """The current folder of each bucket, or that from before a batch."""
        if not exists(self.spark, self.path):
            return {}
        batches = []
        for folder in list_dirs(self.spark, self.path):
            number = int(os.path.basename(folder).split("-")[0])
            if (before is None or number < before) and exists(self.spark, os.path.join(folder, "_SUCCESS")):
                batches.append((number, folder))
        return {int(f.rsplit("=", 1)[1]): f for _, batch in sorted(batches) for f in list_dirs(self.spark, batch)}

    def _rows(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        """The table after the last finished batch."""
        return self._rows([*self._folders().values()])

    def merge(self, rows: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Add a batch; ``combine`` makes one row per key out of old and new ones."""
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")
        new = stored(rows.withColumn("bucket", bucket), "batch")
        changed = {r.bucket for r in new.select("bucket").distinct().collect()}
        old = [f for b, f in self._folders(batch_id).items() if b in changed]
        target = os.path.join(self.path, f"{batch_id}-{uuid.uuid4().hex[:12]}")
        (combine(self._rows(old).unionByName(new.drop("bucket"))).withColumn("bucket", bucket)
         .repartition("bucket").write.partitionBy("bucket").parquet(target))
        for folder in self._replaced:
            delete_folder(self.spark, folder)
        self._replaced = [f for f in old if f in self._own]
        self._own |= set(list_dirs(self.spark, target))
