"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length decides how well they pack, and there
are at most as many lengths as a sequence has tokens.  So the pieces are
counted per length in Spark, the counts are planned on the driver, and every
piece finds its place from its length and its rank among pieces of that length.

The plan opens a sequence with the longest piece left and looks for one, two or
three pieces whose lengths add up to the gap exactly, using an index of the
sums that the lengths left can make.  If no sum fits, the longest piece that
fits goes in and the search is repeated for the smaller gap.  Equal sequences
are planned once, with their number.

Null texts count as empty: they give one piece that holds the end mark alone.
Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from recordqa.llm.texts import stored
from recordqa.sources.tables import read_table

CAPACITY = 4096
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 200_000


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Token ids of texts, remembering those of each word.

    The vocabulary never joins characters across spaces, so a text's ids are
    those of its space-separated parts.  Parts of plain letters, with signs after
    them, go to the model directly; all others take the tokenizer's full path.
    The strings of special tokens inside a text become those tokens.
    """

    PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([.,:;!?*#$%&|()+-]*)")

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xC0, 0x100)}
        self.known: dict[str, bytes] = {"": b""}

    def _encode(self, part: str) -> bytes:
        plain = self.PLAIN.fullmatch(part)
        if plain:
            ids = [t.id for run in plain.groups() if run
                   for t in self.model.tokenize(run.lower().translate(self.letters))]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        if len(self.known) >= CACHED_WORDS:
            self.known.clear()
        self.known[part] = found = np.array(ids, "<u4").tobytes()
        return found

    def __call__(self, text: str) -> bytes:
        """Little-endian 32-bit ids of the text."""
        known, encode = self.known, self._encode
        return b"".join([ids if (ids := known.get(part)) is not None else encode(part)
                         for part in text.replace("\n", " ").split(" ")])


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), end each with END_ID and cut it at the capacity.

    Besides the piece there are the task that made it and its rank among the
    pieces of its length in that task.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches):
        encode, task, ranks = WordEncoder(vocabulary), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, ranks[length]))
                    ranks[length] += 1
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "task", "rank"])

    # ids travel as text, as pandas would turn integers beside a null into floats
    kind = docs.schema["doc_id"].dataType
    plain = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    return plain.mapInPandas(
        cut, "doc_id string, piece int, start long, length long, ids_crc32 long, task int, rank long"
    ).withColumn("doc_id", F.col("doc_id").cast(kind))


class LengthIndex:
    """How many pieces of each length are left, and which sums two of them make."""

    def __init__(self, counts: np.ndarray) -> None:
        self.left = counts.copy()
        self.capacity = len(counts) - 1
        self.pairs = np.zeros(2 * len(counts), np.int64)
        present = np.flatnonzero(counts)
        for i, length in enumerate(present):
            self.pairs[length + present[i + 1:]] += 1
        self.pairs[2 * np.flatnonzero(counts >= 2)] += 1

    def take(self, length: int, n: int = 1) -> None:
        before, after = self.left[length], self.left[length] - n
        self.left[length] = after
        if before >= 2 > after:
            self.pairs[2 * length] -= 1
        if not after:
            self.pairs[length + np.flatnonzero(self.left)] -= 1

    def pair(self, total: int) -> tuple[int, int] | None:
        """The two lengths with this sum whose longer one is longest."""
        if total < 2 or not self.pairs[total]:
            return None
        longer = np.arange(min(total - 1, self.capacity), (total - 1) // 2, -1)
        fits = (self.left[longer] > 0) & (self.left[total - longer] > (longer * 2 == total))
        if not fits.any():
            return None
        first = int(longer[fits.argmax()])
        return first, total - first

    def exact(self, gap: int) -> tuple[int, ...] | None:
        """One, two or three lengths left that add up to the gap."""
        if self.left[gap]:
            return (gap,)
        if two := self.pair(gap):
            return two
        lengths = np.flatnonzero(self.left[:gap])[::-1]
        for first in lengths[self.pairs[gap - lengths] > 0]:
            rest = self.pair(gap - int(first))
            if rest and Counter((int(first), *rest))[int(first)] <= self.left[first]:
                return (int(first), *rest)
        return None


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Where the pieces of each length go; ``counts`` has their number by length.

    A row says: from rank ``first`` on, pieces of ``length`` lie side by side,
    ``each`` in a sequence, from ``offset`` on, beginning with ``sequence``.
    """
    index, capacity = LengthIndex(counts), len(counts) - 1
    used = np.zeros(len(counts), np.int64)
    runs, sequence = [], 0
    while (longest := int(np.flatnonzero(index.left).max(initial=0))):
        inside: Counter[int] = Counter({longest: 1})
        index.take(longest)
        gap = capacity - longest
        while gap:
            found = index.exact(gap)
            if not found:
                fitting = np.flatnonzero(index.left[:gap])
                if not len(fitting):
                    break
                length = int(fitting[-1])
                found = (length,) * int(max(1, min(index.left[length], gap // length - 3)))
            for length, n in Counter(found).items():
                index.take(length, n)
                inside[length] += n
                gap -= length * n
        more = min(int(index.left[length]) // n for length, n in inside.items())
        offset = 0
        for length, n in inside.items():
            if more:
                index.take(length, n * more)
            runs.append((length, used[length], n, sequence, offset))
            used[length] += n * (more + 1)
            offset += length * n
        sequence += more + 1
    return pd.DataFrame(runs, columns=["length", "first", "each", "sequence", "offset"], dtype="int64")


def place_column(plan: pd.DataFrame):
    """Column function: sequence and offset of a piece from its length and rank."""
    plan = plan.sort_values(["length", "first"])
    columns = {c: plan[c].to_numpy() for c in plan.columns}
    keys = columns["length"] * 2 ** 48 + columns["first"]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(keys, length.to_numpy() * 2 ** 48 + rank.to_numpy(), "right") - 1
        since = rank.to_numpy() - columns["first"][run]
        each = columns["each"][run]
        return pd.DataFrame({"sequence_id": columns["sequence"][run] + since // each,
                             "offset": columns["offset"][run] + since % each * columns["length"][run]})
    return place


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all ``docs`` (doc_id, text) with their sequence and offset."""
    pieces = stored(cut_pieces(docs, vocabulary, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    earlier = W.partitionBy("length").orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "task"])
    return (ranked.withColumn("at", place_column(plan_sequences(counts))("length", F.col("before") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset"))


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document, tokenized and packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, base, "documents"), vocabulary_path())
