"""Record dimensions: dataset, data provider, provider, country and language.

Names come from the record; codes from the dimension dictionary, 0 for a
null or unlisted name.  Group ids of all reports are built from the codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordqa.functions.joins import BROADCAST_MAX_ROWS
from recordqa.functions.plan import compute_once
from recordqa.functions.sql import first_entity, lit
from recordqa.schema import DIMENSIONS

CODE_COLUMNS = [f"{d}_code" for d in DIMENSIONS]


def _first_instance(entity: str, field: str) -> str:
    inst = f"try_element_at({entity}.fields[{lit(field)}], 1)"
    return f"coalesce({inst}.value, {inst}.resource)"


def dimension_names(records: DataFrame) -> DataFrame:
    """Add the five dimension names of each record.

    Dataset is the first collection name; data provider and provider the first
    instance in the first aggregation; country and language the first instance
    in the aggregator's aggregation.  A tagged literal gives its value, a link
    its URI.
    """
    first = compute_once(records, {"_agg": first_entity("Aggregation"), "_aagg": first_entity("AggregatorAggregation")})
    return compute_once(first, {
        "dataset": F.col("dataset_name"),
        "data_provider": _first_instance("_agg", "edm:dataProvider"),
        "provider": _first_instance("_agg", "edm:provider"),
        "country": _first_instance("_aagg", "edm:country"),
        "language": _first_instance("_aagg", "edm:language"),
    }, keep=records.columns)


def clean_dictionary(dictionary: DataFrame) -> DataFrame:
    """The dictionary with exact repeated rows counted once."""
    return dictionary.select("dimension", "code", "name").distinct()


def add_codes(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``<dimension>_code`` for every dimension name column of ``df``."""
    dictionary = clean_dictionary(dictionary)
    # one size check for the whole dictionary; each dimension's lookup is a part of it
    small = dictionary.count() <= BROADCAST_MAX_ROWS
    for dim in DIMENSIONS:
        lookup = (dictionary.filter(F.col("dimension") == dim)
                  .select(F.col("name").alias(f"_{dim}_name"),
                          F.col("code").alias(f"_{dim}_code")))
        if small:
            lookup = F.broadcast(lookup)
        df = (df.join(lookup, F.col(dim) == F.col(f"_{dim}_name"), "left")
              .withColumn(f"{dim}_code", F.coalesce(F.col(f"_{dim}_code"), F.lit(0)).cast("int"))
              .drop(f"_{dim}_name", f"_{dim}_code"))
    return df


def record_dimensions(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row per record with its five dimension names and codes."""
    named = dimension_names(records)
    coded = add_codes(named.select("line_id", "record_id", *DIMENSIONS), dictionary)
    return coded.select("line_id", "record_id", *DIMENSIONS, *CODE_COLUMNS)
