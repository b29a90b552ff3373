"""Dimension dictionaries: refreshing codes, listing new names, pruning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.spans import ranked
from recordqa.operators.dimensions import clean_dictionary
from recordqa.schema import DIMENSIONS


def used_names(dims: DataFrame) -> DataFrame:
    """Distinct (dimension, name) pairs that valid records use."""
    return (dims.select(F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).alias("name")) for d in DIMENSIONS]))
        .alias("p")).select("p.dimension", "p.name")
            .filter(F.col("name").isNotNull()).distinct())


def dictionary_refresh(dictionary: DataFrame, dims: DataFrame) -> DataFrame:
    """Merge record names into the dictionary.

    Existing entries keep their code; a new name gets the highest code of its
    dimension plus its rank among that dimension's new names in code-point
    order.  ``is_new`` marks new names, ``used`` names at least one record has.
    """
    old = clean_dictionary(dictionary)
    used = used_names(dims).withColumn("used", F.lit(True))
    top = old.groupBy("dimension").agg(F.max("code").alias("_top"))
    new = (used.join(old.select("dimension", "name"), ["dimension", "name"], "left_anti")
           .select("dimension", "name"))
    new = (ranked(new, ["dimension"], [F.col("name")], "_rank").join(F.broadcast(top), "dimension", "left")
           .select("dimension",
                   (F.coalesce(F.col("_top"), F.lit(0)) + F.col("_rank")).cast("int").alias("code"),
                   "name", F.lit(True).alias("is_new"), F.lit(True).alias("used")))
    existing = (old.join(used, ["dimension", "name"], "left")
                .select("dimension", F.col("code").cast("int"), "name", F.lit(False).alias("is_new"),
                        F.coalesce(F.col("used"), F.lit(False)).alias("used")))
    return existing.unionByName(new)


def new_entries(refreshed: DataFrame) -> DataFrame:
    """Names missing from the dictionary, per dimension."""
    return refreshed.filter("is_new").select("dimension", "code", "name")


def prune_dictionary(refreshed: DataFrame) -> DataFrame:
    """Only the entries some record uses."""
    return refreshed.filter("used").select("dimension", "code", "name")
