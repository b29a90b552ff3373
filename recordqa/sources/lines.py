"""Reading record lines and separating the lines that are not one JSON object.

A corpus arrives as lines of JSON text.  Bad lines must never stop a job: they
are parsed with ``try_parse_json`` and routed to a reject table, and every
other job takes exactly the valid lines as its records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.functions.plan import compute_once
from recordqa.functions.sql import lit

# JSON's insignificant white space.
JSON_WS = " \t\r\n"

INVALID_COLUMNS = ["line_id", "file", "line_no", "reason"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read record lines from Parquet (line_id, file, line_no, loaded_at, line)."""
    return spark.read.parquet(path)


def parse_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Add ``doc`` (variant) and ``valid``.

    A line is valid when its whole text, with optional JSON white space around
    it, is one JSON object without repeated keys.  The parser stops after the
    first value and ignores what follows, so the line is parsed as the first
    element of an array that ends with the line's own hash: text after the
    object moves the hash away from the second place.
    """
    paired = f"try_parse_json(concat('[', {text_col}, ',', xxhash64({text_col}), ']'))"
    parsed = compute_once(lines, {"_pair": paired})
    whole = (f"coalesce(startswith(btrim({text_col}, {lit(JSON_WS)}), '{{') "
             f"AND try_variant_get(_pair, '$[1]', 'bigint') = xxhash64({text_col}), false)")
    parsed = compute_once(parsed, {"doc": "try_variant_get(_pair, '$[0]', 'variant')", "valid": whole})
    return parsed.drop("_pair")


def reason_expr(text_col: str = "line") -> F.Column:
    """Why a line is rejected: ``blank`` (empty or only white space) or ``malformed``."""
    return F.expr(f"CASE WHEN btrim({text_col}, {lit(JSON_WS)}) = '' THEN 'blank' ELSE 'malformed' END")


def rejected_lines(parsed: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per invalid line with the reason: ``blank`` or ``malformed``."""
    return (parsed.filter(~F.col("valid"))
            .select("line_id", "file", "line_no", reason_expr(text_col).alias("reason")))


def valid_lines(parsed: DataFrame) -> DataFrame:
    """The lines that hold one JSON object, with their parsed ``doc``."""
    return parsed.filter(F.col("valid")).drop("valid")


def split_invalid(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw lines into (valid lines with ``doc``, rejected lines)."""
    parsed = parse_lines(lines)
    return valid_lines(parsed), rejected_lines(parsed)
