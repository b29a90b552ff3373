"""Quality rules whose limits follow each language and source.

Fixed cut-offs suit one kind of text and fail another.  Here every measure
gets its upper limit from a mergeable quantile sketch of its values in the
document's own language and source: three times the distance between the
median and the lower quartile above the median, plus a tolerance.  Documents
with fewer than 50 words, or with over half of their words in repeated
three-word windows, fail whatever their group looks like; they also stay out
of the sketches.

Null texts count as empty and fail; null languages and sources form groups of
their own; repeated rows give repeated results.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.functions.joins import join_lookup
from recordqa.llm.texts import per_text, stored, utf8
from recordqa.sources.tables import read_table

SPACES = b" \t\n\x0b\x0c\r"
CONTINUATION = bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Measures with adaptive limits: expression over the counts, and the tolerance
# added so that groups of nearly equal texts keep their ordinary variation.
MEASURES = {
    "symbol_share": ("n_symbols / n_words", 0.1),
    "duplicate_line_share": ("n_dup_lines / n_lines", 0.4),
    "repeat_share": ("n_repeat_words / n_words", 0.3),
    "capital_share": ("n_capitals / word_chars", 0.25),
    "word_length": ("word_chars / n_words", 4.0),
}
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered += i + 3 - max(i, end)
            end = i + 3
    return covered


def measure(text: bytes) -> tuple[int, ...]:
    """The counts of one text: COUNTS, then lines with a word and A-Z letters."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, SPACES + CONTINUATION)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(text) - len(text.translate(None, CAPITALS)))


def _measure_batches():
    names = [*COUNTS, "n_lines", "n_capitals"]
    return lambda texts: pd.DataFrame([measure(t) for t in texts], columns=names)


def quality_counts(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every text."""
    column = per_text(_measure_batches, ", ".join(f"{c} long" for c in [*COUNTS, "n_lines", "n_capitals"]))
    return docs.select("doc_id", "lang", "source", column(utf8()).alias("m")).select(
        "doc_id", "lang", "source", "m.*")


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """One row per language and source with the upper limit of each measure.

    Sketches are built per task and merged, so a source of any size costs one
    small sketch per task.
    """
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        *(F.kll_sketch_agg_double(m).alias(m) for m in MEASURES))

    def limit(name: str):
        middle, low = (F.kll_sketch_get_quantile_double(name, F.lit(q)) for q in (0.5, 0.25))
        return (middle + 3 * (middle - low) + MEASURES[name][1]).alias(f"max_{name}")

    return sketches.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                           *map(limit, MEASURES))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, measures, limits and verdict of every row of ``docs`` (doc_id, text, lang, source)."""
    counts = stored(quality_counts(docs), "quality-counts")
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    measured = counts.withColumn("base_failed", failed).withColumns(
        {m: F.expr(f"coalesce(try_divide({e.replace(' / ', ', ')}), 0D)") for m, (e, _) in MEASURES.items()})
    limits = adaptive_limits(measured)
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    within = F.lit(True)
    for m in MEASURES:
        within &= F.col(m) <= F.coalesce(F.col(f"max_{m}"), F.lit(float("inf")))
    return (join_lookup(measured, limits, same_group)
            .withColumn("kept", ~F.col("base_failed") & within).drop("of_lang", "of_source"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(read_table(spark, base, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", *MEASURES)
