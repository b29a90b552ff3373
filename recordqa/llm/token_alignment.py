"""Aligning the tokens of two vocabularies, and how usual each link is in the corpus.

A text is tokenized by a byte-level vocabulary (A) and by a piece vocabulary (B).
Where a token of each ends at the same byte, the text is cut; the tokens between
two cuts form a group, and the two tokens that end it are linked.

How often two ids are linked is counted from inverted bitmaps.  Documents are
numbered in blocks.  For every id pair a block has one compressed bitmap of the
documents that link it, and one more for each binary digit of the further links
in a document (a multiplicity plane).  Blocks cover different documents, so the
bitmaps of a pair are merged by adding up their set bits.  The totals then go
back along the same bitmaps and are added up per document.

Null and empty texts have no tokens, and neither have texts that a vocabulary
does not give back byte by byte, such as those with U+2581.  Their numbers are
zero and their digest is ''.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordqa.llm.texts import stored
from recordqa.sources.tables import read_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
BLOCK_DOCUMENTS = 1 << 14
BLOCK_CHARACTERS = 8_000_000
ENCODED_AT_ONCE = 20_000
DOCUMENTS_PLANE = -1

DOCUMENT_FIELDS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
POSTING_FIELDS = "a int, b int, plane int, n long, bits binary"


class Units(NamedTuple):
    """Alignment of distinct text parts; the links of part i begin at first[i]."""

    exact: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_links: np.ndarray
    first: np.ndarray
    a: np.ndarray
    b: np.ndarray
    groups: list[str]


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, the other bytes take the
    code points from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Tokenizes text parts with both vocabularies and links their tokens.

    Parts begin with a space that follows another character.  Neither vocabulary
    has a token that goes on over such a place, so the tokens of a text are those
    of its parts.
    """

    split = re.compile(r"(?<=\S)(?= )").split

    def __init__(self, folder: str) -> None:
        import sentencepiece
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.by_bytes = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
        self.by_bytes.encode_special_tokens = True
        self.by_pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_VOCABULARY))
        letters = byte_letters()
        entries = sorted(json.loads(self.by_bytes.to_str())["model"]["vocab"].items(), key=lambda x: x[1])
        self.a_bytes = [bytes(map(letters.get, t)) if letters.keys() >= set(t) else t.encode() for t, _ in entries]
        pieces = self.by_pieces
        self.b_bytes = [bytes([int(pieces.id_to_piece(i)[1:-1], 16)]) if pieces.is_byte(i)
                        else pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(len(pieces))]
        self.space = pieces.piece_to_id("▁")
        self.a_sizes = np.array([*map(len, self.a_bytes)])
        self.b_sizes = np.array([*map(len, self.b_bytes)])

    def encode(self, units: list[str]) -> tuple[list[list[int]], list[list[int]]]:
        """Ids of parts that begin with a space, by either vocabulary."""
        a = [e.ids for e in self.by_bytes.encode_batch_fast(units, add_special_tokens=False)]
        b = self.by_pieces.encode([u[1:] for u in units], num_threads=1)
        return a, [ids or [self.space] for ids in b]

    def align(self, units: list[str]) -> Units:
        """Groups and links of each part."""
        found = [self._align(units[i:i + ENCODED_AT_ONCE]) for i in range(0, len(units), ENCODED_AT_ONCE)]
        exact, n_a, n_b, n_links, a, b = (np.concatenate(x) for x in list(zip(*found))[:6])
        return Units(exact, n_a, n_b, n_links, np.cumsum(n_links) - n_links, a, b, [g for f in found for g in f[6]])

    def _align(self, units: list[str]) -> tuple:
        a_lists, b_lists = self.encode(units)
        exact = np.array([b"".join(map(self.a_bytes.__getitem__, a)) == (raw := u.encode())
                          == b"".join(map(self.b_bytes.__getitem__, b)) for u, a, b in zip(units, a_lists, b_lists)])
        a_lists = [a if ok else [] for a, ok in zip(a_lists, exact)]
        b_lists = [b if ok else [] for b, ok in zip(b_lists, exact)]
        n_a, n_b = np.array([*map(len, a_lists)]), np.array([*map(len, b_lists)])
        a = np.fromiter((i for ids in a_lists for i in ids), np.int64, n_a.sum())
        b = np.fromiter((i for ids in b_lists for i in ids), np.int64, n_b.sum())
        _, a_last, b_last = np.intersect1d(self.a_sizes[a].cumsum(), self.b_sizes[b].cumsum(),
                                           assume_unique=True, return_indices=True)
        a_text, b_text = [*map(str, a.tolist())], [*map(str, b.tolist())]
        groups, i, j = [], 0, 0
        for i_end, j_end in zip((a_last + 1).tolist(), (b_last + 1).tolist()):
            groups.append(",".join(a_text[i:i_end]) + "|" + ",".join(b_text[j:j_end]))
            i, j = i_end, j_end
        ends = np.searchsorted(a_last, n_a.cumsum()).tolist()
        starts = [0, *ends[:-1]]
        joined = [";".join(groups[s:e]) for s, e in zip(starts, ends)]
        return exact, n_a, n_b, np.diff([0, *ends]), a[a_last], b[b_last], joined


def bitmap(numbers: np.ndarray) -> bytes:
    """A set of ascending 16-bit numbers: listed if few, else one bit for each."""
    listed = numbers.astype("<u2").tobytes()
    if len(listed) <= BLOCK_DOCUMENTS // 8:
        return b"L" + listed
    bits = np.zeros(BLOCK_DOCUMENTS, bool)
    bits[numbers] = True
    return b"B" + np.packbits(bits).tobytes()


def members(packed: bytes) -> np.ndarray:
    """The numbers in a bitmap."""
    if packed[:1] == b"L":
        return np.frombuffer(packed, "<u2", offset=1)
    return np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8, offset=1)))


def bitmaps(keys: np.ndarray) -> list[tuple[int, int, bytes]]:
    """(pair, set bits, bitmap) for ascending keys that hold a pair and a document number."""
    pairs, numbers = np.divmod(keys, BLOCK_DOCUMENTS)
    starts = np.flatnonzero(np.diff(pairs, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    return [(pair, end - start, bitmap(numbers[start:end]))
            for pair, start, end in zip(pairs[starts].tolist(), starts.tolist(), ends.tolist())]


def invert(pairs: np.ndarray, documents: np.ndarray) -> list[tuple[int, int, int, bytes]]:
    """(pair, plane, set bits, bitmap) from the pair and document of every link in a block."""
    keys, times = np.unique(pairs * BLOCK_DOCUMENTS + documents, return_counts=True)
    further = times - 1
    planes = {DOCUMENTS_PLANE: keys}
    for digit in range(int(further.max(initial=0)).bit_length()):
        planes[digit] = keys[further >> digit & 1 == 1]
    return [(pair, plane, n, bits) for plane, chosen in planes.items() for pair, n, bits in bitmaps(chosen)]


def align_block(aligner: Aligner, texts: list[str]) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Token numbers and group digest of each text, and the bitmaps of the block."""
    known: dict[str, int] = {}
    parts = [[known.setdefault(u, len(known)) for u in aligner.split(" " + t)] if t else [] for t in texts]
    sizes = [*map(len, parts)]
    documents = np.repeat(np.arange(len(texts)), sizes)
    unit = np.fromiter((u for p in parts for u in p), np.int64, len(documents))
    if not len(unit):
        units = Units(*(np.zeros(0, np.int64) for _ in range(7)), [])
    else:
        units = aligner.align([*known])
    whole = np.ones(len(texts), bool)
    whole[documents[units.exact[unit] == 0]] = False
    kept = whole[documents]
    documents, unit = documents[kept], unit[kept]

    def total(column: np.ndarray) -> np.ndarray:
        return np.bincount(documents, column[unit], len(texts)).astype(np.int64)

    digests = [hashlib.sha256(";".join(map(units.groups.__getitem__, p)).encode()).hexdigest() if p and ok else ""
               for p, ok in zip(parts, whole)]
    n_links = units.n_links[unit]
    before = np.cumsum(n_links) - n_links
    link = np.arange(n_links.sum()) + np.repeat(units.first[unit] - before, n_links)
    rows = invert(units.a[link] << 32 | units.b[link], np.repeat(documents, n_links))
    links = total(units.n_links)
    numbers = pd.DataFrame({"n_a": total(units.n_a), "n_b": total(units.n_b), "n_groups": links, "n_links": links,
                            "groups_sha256": digests})
    pair, plane, n, bits = zip(*rows) if rows else ((),) * 4
    pair = np.array(pair, np.int64)
    return numbers, pd.DataFrame({"a": pair >> 32, "b": pair & 0xFFFFFFFF, "plane": plane, "n": n, "bits": bits})


def align_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Rows of two kinds for ``docs`` (doc_id, text): documents by number, and bitmaps.

    ``block`` and ``number`` name a document; bitmap rows have no ``number``.
    """
    plain = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = StructType.fromDDL(f"block long, number int, {DOCUMENT_FIELDS}, {POSTING_FIELDS}").add(plain.schema["doc_id"])
    arrow = to_arrow_schema(schema)

    def run(batches):
        aligner, block = Aligner(folder), TaskContext.get().partitionId() << 32
        ids, texts, characters = [], [], 0

        def aligned():
            numbers, postings = align_block(aligner, texts)
            for part in (numbers.assign(doc_id=ids, number=range(len(ids))), postings):
                yield pa.RecordBatch.from_pylist([], arrow) if part.empty else pa.RecordBatch.from_arrays(
                    [pa.array([block] * len(part), f.type) if f.name == "block" else
                     pa.array(part[f.name].tolist(), f.type) if f.name in part else pa.nulls(len(part), f.type)
                     for f in arrow], schema=arrow)

        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                characters += len(text)
                if len(texts) == BLOCK_DOCUMENTS or characters >= BLOCK_CHARACTERS:
                    yield from aligned()
                    ids, texts, characters, block = [], [], 0, block + 1
        if texts:
            yield from aligned()

    return plain.mapInArrow(run, schema)


def pair_totals(postings: DataFrame) -> DataFrame:
    """a, b, documents and links of every id pair, and whether no other A id is linked to b more often."""
    in_documents = F.col("plane") == DOCUMENTS_PLANE
    weight = F.when(in_documents, 1).otherwise(F.expr("shiftleft(1L, plane)"))
    totals = postings.groupBy("a", "b").agg(F.sum(F.when(in_documents, F.col("n"))).alias("documents"),
                                            F.sum(F.col("n") * weight).alias("links"))
    return totals.withColumn("best", F.col("links") == F.max("links").over(W.partitionBy("b")))


def score_block(rows: pd.DataFrame) -> pd.DataFrame:
    """Per document of a block, the links that are their B id's best and the sum of link totals."""
    found = [members(bits) for bits in rows["bits"]]
    sizes = [*map(len, found)]
    numbers = np.concatenate(found).astype(np.int64)
    times = np.left_shift(1, rows["plane"].clip(lower=0).to_numpy(np.int64))
    n_best, count_sum = np.zeros((2, BLOCK_DOCUMENTS), np.int64)
    np.add.at(n_best, numbers, np.repeat(times * rows["best"].to_numpy(), sizes))
    np.add.at(count_sum, numbers, np.repeat(times * rows["links"].to_numpy(), sizes))
    linked = np.unique(numbers)
    return pd.DataFrame({"block": rows["block"].iloc[0], "number": linked,
                         "n_best": n_best[linked], "count_sum": count_sum[linked]})


def aligned_scores(docs: DataFrame, folder: str) -> DataFrame:
    """Numbers of tokens, groups and links of each document, and how usual its links are."""
    rows = stored(align_documents(docs, folder), "alignment")
    postings = rows.where("number is null").select("block", "a", "b", "plane", "n", "bits")
    scores = (postings.join(pair_totals(postings), ["a", "b"]).select("block", "plane", "bits", "links", "best")
              .groupBy("block").applyInPandas(score_block, "block long, number int, n_best long, count_sum long"))
    known = rows.where("number is not null").select(
        "block", "number", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    return (known.join(scores, ["block", "number"], "left").drop("block", "number")
            .fillna(0, ["n_best", "count_sum"])
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """Every document's alignment between the byte and the piece vocabulary."""
    return aligned_scores(read_table(spark, base, "documents"), os.environ["TOKENIZER_DIR"])
