"""Removal of passages that repeat within or across documents.

A word goes if it lies in a window of 20 words whose words also stand earlier:
in a document with a smaller id, or before it in the same document.  Repeats
are found level by level, each level twice as long as the one before:

1. Each 20-word window is represented by the smallest hash of its 10-word
   windows, so equal windows have equal representatives.  Only representatives
   met more than once go on; they are few, as neighbours share them.
2. Windows with such a representative are extended to 20 words, by joining the
   hashes of their halves, and looked up again with the place where they begin.
   None is extended further once the wanted length is reached.

Documents are dealt into blocks by their id.  A block sends each hash once,
however often it occurs there, so a passage that stands in every document costs
one entry a block and no key grows with its copies.

Null texts have no words.  Rows with equal ids keep their order within a
block; a null id comes first.  Hashes have 64 bits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.llm.near_duplicates import mixed
from recordqa.llm.texts import utf8
from recordqa.sources.tables import read_table

WINDOW = 20
BLOCK_BYTES = 2_000_000
BLOCKS_PER_BUCKET = 4
LEAST_BUCKETS = 64
FIRST_ID = -2 ** 63
ENTRIES = "bucket long, block long, hashes binary, ids binary, owners binary, starts binary"


class Block:
    """The documents of one block in order of their ids, with the hashes of their windows."""

    def __init__(self, rows: pd.DataFrame, window: int) -> None:
        rows = rows.sort_values("doc_id", kind="stable")
        self.ids = rows["doc_id"].to_numpy(np.int64)
        self.words = [text.split() for text in rows["text"]]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        self.ends = self.sizes.cumsum()
        level = np.fromiter((xxhash.xxh64_intdigest(w) for words in self.words for w in words), np.uint64, self.sizes.sum())
        half, length = window // 2, 1
        while length < half:  # twice as long, or up to the half
            step = min(length, half - length)
            level = mixed(mixed(level[:max(len(level) - step, 0)], length) + level[step:])
            length += step
        left = max(len(level) - half, 0)
        full = mixed(mixed(level[:left], half) + level[half:])
        owner = np.repeat(np.arange(len(self.words)), self.sizes)[:left]
        place = np.arange(left)
        whole = place + window <= self.ends[owner]
        self.begin, self.owner, self.full = place[whole], owner[whole], full[whole]
        smallest = level[:left].copy()
        for shift in range(1, half + 1):
            np.minimum(smallest, level[shift:shift + left], out=smallest)
        self.smallest = smallest[whole]


def member(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``wanted``."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def gathered(rows: pd.DataFrame) -> np.ndarray:
    """All packed hashes of the rows, sorted."""
    return np.sort(np.frombuffer(b"".join(rows["hashes"]), np.uint64))


def entries(block: int, buckets: int, hashes: np.ndarray, ids=None, owners=None, starts=None) -> pd.DataFrame:
    """Packed entries of a block, one row per bucket; without places if there are none."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    rows = []
    for part in np.split(order, cuts) if len(order) else ():
        row = [bucket[part[0]], block, hashes[part].tobytes(), b"", b"", b""]
        if ids is not None:
            used, owner = np.unique(owners[part], return_inverse=True)
            row[3:] = ids[used].tobytes(), owner.astype(np.uint32).tobytes(), starts[part].astype(np.uint32).tobytes()
        rows.append(row)
    return pd.DataFrame(rows, columns=["bucket", "block", "hashes", "ids", "owners", "starts"])


def met_elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block the hashes of a bucket that another block has too.

    With places, only those that another block has earlier.
    """
    parts = [np.frombuffer(h, np.uint64) for h in rows["hashes"]]
    hashes = np.concatenate(parts)
    source = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    if len(rows["ids"].iloc[0]):
        ids = np.concatenate([np.frombuffer(i, np.int64)[np.frombuffer(o, np.uint32)] for i, o in zip(rows["ids"], rows["owners"])])
        starts = np.frombuffer(b"".join(rows["starts"]), np.uint32)
        order = np.lexsort((starts, ids, hashes))
        repeated = np.append(False, hashes[order][1:] == hashes[order][:-1])
    else:
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.append(False, same) | np.append(same, False)
    hits = order[repeated]
    hits = hits[np.argsort(source[hits], kind="stable")]
    found = [(rows["block"].iloc[source[part[0]]], hashes[part].tobytes())
             for part in np.split(hits, np.flatnonzero(np.diff(source[hits])) + 1) if len(part)]
    return pd.DataFrame(found, columns=["block", "hashes"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words (joined by spaces) of every row of ``docs``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / BLOCK_BYTES) or 1
    buckets = max(LEAST_BUCKETS, blocks // BLOCKS_PER_BUCKET)
    dealt = docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
                        F.coalesce("doc_id", F.lit(FIRST_ID)).alias("doc_id"), utf8().alias("text"))

    def represent(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return entries(key[0], buckets, np.unique(Block(rows, window).smallest))

    def extend(key: tuple, rows: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, window) if len(rows) else None
        if block is None:
            return entries(key[0], buckets, np.empty(0, np.uint64))
        going = np.flatnonzero(member(block.smallest, gathered(repeated)))
        hashes, first = np.unique(block.full[going], return_index=True)
        at = going[first]
        starts = block.begin[at] - (block.ends - block.sizes)[block.owner[at]]
        return entries(key[0], buckets, hashes, block.ids, block.owner[at], starts)

    def cut(key: tuple, rows: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
        block = Block(rows, window)
        again = np.ones(len(block.full), bool)
        again[np.unique(block.full, return_index=True)[1]] = False
        again |= member(block.full, gathered(earlier))
        edges = np.zeros(len(block.ends) and block.ends[-1] + 1, np.int64)
        if again.any():
            np.add.at(edges, block.begin[again], 1)
            np.add.at(edges, block.begin[again] + window, -1)
        gone = edges.cumsum() > 0
        found = []
        for doc_id, words, end in zip(block.ids, block.words, block.ends):
            drop = gone[end - len(words):end]
            n = int(drop.sum())
            kept = [w for w, d in zip(words, drop) if not d] if n else words
            found.append((doc_id, len(words), n, b" ".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(found, columns=["doc_id", "n_words", "n_removed", "kept"])

    reply = "block long, hashes binary"
    by_block = dealt.groupBy("block")
    repeated = by_block.applyInPandas(represent, ENTRIES).groupBy("bucket").applyInPandas(met_elsewhere, reply)
    extended = by_block.cogroup(repeated.groupBy("block")).applyInPandas(extend, ENTRIES)
    earlier = extended.groupBy("bucket").applyInPandas(met_elsewhere, reply)
    kept = by_block.cogroup(earlier.groupBy("block")).applyInPandas(
        cut, "doc_id long, n_words long, n_removed long, kept string")
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(FIRST_ID)))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many words repeat earlier ones, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, base, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
