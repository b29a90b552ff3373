"""Flat token files without an index: writing them, and finding document lengths in them.

Such a file holds the token ids of many documents one after the other, each
document ended by a separator id.  Files are cut into blocks; in each block one
vectorised comparison finds all separators.  A prefix scan over the blocks of a
file then tells each block where its first document began and how many
documents ended before it, so documents may span any number of blocks.

Empty documents count 0 tokens.  Tokens after the last separator are a document
of their own that is marked as not complete; bytes that do not fill a token are
ignored; an empty file has no documents.

Files that this module writes come with a list of their documents, so that each
length finds its ``doc_id``.  Null texts count as empty; repeated rows and rows
without an id are counted one by one; texts may have any length.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from recordqa.llm.texts import per_text
from recordqa.session import checkpoint_dir
from recordqa.sources.tables import read_table

BLOCK_TOKENS = 1 << 18
# Larger files are read by byte ranges; Spark reads others whole, from any file system.
WHOLE_BYTES = 1 << 28
VOCABULARY = "piece_bpe_32k.model"
SEPARATOR = 2  # the vocabulary's end mark, which no text produces
LINE_END = SEPARATOR.to_bytes(2, "little").decode()
CACHED_WORDS = 250_000


class PieceEncoder:
    """Packed 16-bit ids of whole texts, remembering those of each word.

    No piece of the vocabulary has a space after another sign, or a line break, so
    a text's ids are those of its parts cut at such spaces and before line breaks.
    The model puts a space before whatever it encodes.  This gives parts their
    space back; where a part begins with a line break, it is taken off.
    """

    split = re.compile("(?<=[^ \u2581]) |(?=\n)").split

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.encode = model.encode
        self.space = array("H", [model.piece_to_id("\u2581")]).tobytes()
        self.known: dict[str, bytes] = {}

    def _learn(self, parts: list[str]) -> None:
        for part, ids in zip(parts, self.encode(parts, num_threads=1)):
            packed = array("H", ids).tobytes() or self.space
            self.known[part] = packed[2:] if part[:1] == "\n" else packed

    def __call__(self, text: str) -> bytes:
        if not text:
            return b""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        parts = self.split(text)
        new = [part for part in set(parts) if part not in self.known]
        if new:
            self._learn(new)
        return b"".join(map(self.known.__getitem__, parts))


def write_token_files(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Write ``docs`` (doc_id, text) as flat files of 16-bit ids, each document ended by SEPARATOR.

    The files stand in ``path``/kind=tokens.  Files of the same names in
    ``path``/kind=documents list the documents in each, with their places.
    One task writes both, in one go, so they agree even if a task is repeated.
    """
    def make():
        encode = PieceEncoder(vocabulary)
        return lambda texts: pd.DataFrame({"ids": [encode(t or "") for t in texts]})

    coded = docs.select("doc_id", F.monotonically_increasing_id().alias("place"), per_text(make, "ids binary")("text").alias("t"))
    entry = F.to_json(F.struct("place", F.col("doc_id").cast("string").alias("doc_id")))
    line = lambda kind, value: F.struct(F.lit(kind).alias("kind"), value.alias("value"))
    lines = coded.select("place", F.explode(F.array(
        line("documents", entry), line("tokens", F.col("t.ids").cast("string")))).alias("line")).select("place", "line.*")
    lines.sortWithinPartitions("kind", "place").select("kind", "value").write.partitionBy("kind").option(
        "lineSep", LINE_END).text(path)


def listed_documents(spark: SparkSession, path: str) -> DataFrame:
    """File name, document (its number in the file, from 0) and doc_id as text, from the lists beside token files."""
    lines = spark.read.option("lineSep", LINE_END).text(os.path.join(path, "kind=documents"))
    entry = F.from_json("value", "place long, doc_id string")
    return lines.select(F.col("_metadata.file_name").alias("name"), entry.alias("e")).select(
        "name", F.col("e.place").bitwiseAND((1 << 33) - 1).alias("document"), "e.doc_id")


def read_blocks(spark: SparkSession, path: str, token_bytes: int = 2, block_tokens: int = BLOCK_TOKENS,
                whole_bytes: int = WHOLE_BYTES) -> DataFrame:
    """file, n_tokens of the file, block number and packed tokens of each block.

    Files of more than ``whole_bytes`` are dealt out to the tasks block by block.
    These must be on a file system that pyarrow opens by its address.
    """
    step = block_tokens * token_bytes
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    n_tokens = F.floor(F.col("length") / token_bytes).alias("n_tokens")
    starts = F.sequence(F.lit(0), F.col("length").cast("int") - 1, F.lit(step))
    blocks = F.transform(starts, lambda at: F.substring("content", at + 1, F.lit(step)))
    whole = files.where(F.col("length") <= whole_bytes).select(
        F.col("path").alias("file"), n_tokens, F.posexplode(blocks).alias("block", "tokens"))
    large = files.where(F.col("length") > whole_bytes).select(F.col("path").alias("file"), n_tokens, F.explode(
        F.sequence(F.lit(0), F.floor((F.col("length") - 1) / step).cast("int"))).alias("block"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for at in range(len(batch)):
                row = batch.iloc[at:at + 1]
                address = re.sub("^file:/+", "file:///", row["file"].iat[0])
                system, name = fs.FileSystem.from_uri(quote(address, safe=":/%"))
                with system.open_input_file(name) as source:
                    source.seek(int(row["block"].iat[0]) * step)
                    yield row.assign(tokens=[source.read(step)])

    return whole.union(large.repartition("file", "block").mapInPandas(read, whole.schema))


def separator_column(separator: int, token_bytes: int = 2):
    """Column function: places of the separator id in a block of tokens."""
    kind = np.dtype(f"<u{token_bytes}")

    @F.pandas_udf("array<long>")
    def places(blocks: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.frombuffer(b, kind, len(b) // token_bytes) == separator) for b in blocks],
                         dtype=object)
    return places


def document_lengths(blocks: DataFrame, separator: int, token_bytes: int = 2,
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """file, document (from 0), start, n_tokens without the separator, and complete.

    ``blocks`` are those of ``read_blocks``, cut with the same sizes.
    """
    offset = F.col("block").cast("long") * block_tokens
    ends = blocks.select("file", "n_tokens", "block", separator_column(separator, token_bytes)("tokens").alias("at")).select(
        "file", "n_tokens", "block", F.transform("at", lambda x: x + offset).alias("ends"))
    earlier = W.partitionBy("file").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    stitched = ends.withColumns({
        "begin": F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)),
        "before": F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)),
    })
    next_start = F.coalesce(F.array_max("ends") + 1, "begin")
    is_last = (F.col("block") + 1) * F.lit(block_tokens).cast("long") >= F.col("n_tokens")
    rest = F.when(is_last & (next_start < F.col("n_tokens")), F.array("n_tokens")).otherwise(F.array().cast("array<long>"))
    every = stitched.select("file", "n_tokens", "begin", "before", "ends", F.posexplode(F.concat("ends", rest)).alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("begin")).otherwise(F.get("ends", F.col("i") - 1) + 1)
    return every.select("file", (F.col("before") + F.col("i")).alias("document"), start.alias("start"),
                        (F.col("end") - start).alias("n_tokens"), (F.col("end") < F.col("n_tokens")).alias("complete"))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id and n_tokens of every row of ``docs`` (doc_id, text), found in token files written for it."""
    if docs.isEmpty():
        return docs.selectExpr("doc_id", "0L AS n_tokens", "'' AS name", "0L AS document", "0L AS start")
    spark = docs.sparkSession
    path = os.path.join(checkpoint_dir(spark), "token-files", uuid.uuid4().hex[:12])
    write_token_files(docs, vocabulary, path)
    lengths = document_lengths(read_blocks(spark, os.path.join(path, "kind=tokens")), SEPARATOR)
    named = lengths.withColumn("name", F.substring_index("file", "/", -1))
    return named.join(listed_documents(spark, path), ["name", "document"]).select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_tokens", "name", "document", "start")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and where they stand in the token files."""
    return count_tokens(read_table(spark, base, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
