"""Near-duplicate documents by ProbMinHash signatures, banding and verification.

Two texts are near duplicates if the sets of their five-word shingles have a
Jaccard similarity of at least 0.8; classes are the connected groups of such
pairs.  The steps:

1. Every text gets a signature.  Each shingle sends points at exponential
   intervals, faster the more often it occurs, to random registers; a register
   keeps the shingle that came first.  A shingle stops once its next point would
   be later than all registers, so long texts cost little more than one point a
   shingle.  Equal registers estimate the probability Jaccard similarity.
2. Equal texts are merged; one stands for all of them from here on.
3. Signatures are cut into bands; texts with an equal band share a bucket.
4. In each bucket the most central text, the one that shares most buckets, is
   compared with all texts of other classes and then leaves the bucket.  This
   repeats with the classes found so far, smallest class first, as long as each
   round at least halves the pairs left.  So a large group of copies never forms
   all its pairs.
5. Where a bucket still holds several classes, all pairs between them are
   compared, in blocks that spread over the tasks.  Texts of one template that
   are just below the limit cost most here, since nothing but a comparison can
   tell which of them are linked.

Texts of fewer than five words are one shingle; null and wordless texts are
like no other.  Rows with a null id are left out of classes.  Words are
compared in lower case, without signs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from recordqa.llm.decontaminate import fold_words
from recordqa.llm.texts import per_text, stored, utf8
from recordqa.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4
REGISTERS = BANDS * ROWS
CHUNK_SHINGLES = 60_000
# Largest bitmap of wanted ids sent to all executors: 8 MB.
FILTER_BITS = 1 << 26
# Fewer pairs than this are compared at once instead of in further rounds.
FEW_PAIRS = 1_000_000
# Texts and bytes of shingles in a block, and shingles compared at a time.
BLOCK_TEXTS, BLOCK_BYTES, SLICE = 256, 8_000_000, 4096


def mixed(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    z = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) % 2 ** 64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def shingles(words: list[bytes]) -> np.ndarray:
    """Hash of each window of five words; shorter texts are one window."""
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        hashes = np.append(hashes, np.zeros(SHINGLE_WORDS - len(words), np.uint64)) if words else hashes
    found = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for k in range(SHINGLE_WORDS):
        found = mixed(found + hashes[k:k + len(found)], k)
    return found


def signatures(texts: list[np.ndarray]) -> np.ndarray:
    """The first shingle in each register, a row per text; ``texts`` are their shingles."""
    sets = [np.unique(t, return_counts=True) for t in texts]
    owner = np.repeat(np.arange(len(texts)), [len(s) for s, _ in sets])
    element = np.concatenate([s for s, _ in sets]) if sets else np.empty(0, np.uint64)
    rate = 1 + np.log2(np.concatenate([n for _, n in sets])) if sets else np.empty(0)
    earliest = np.full(len(texts) * REGISTERS, np.inf)
    winner = np.zeros(len(texts) * REGISTERS, np.uint64)
    time, sent, burst = np.zeros(len(element)), 0, 1
    while len(element):
        for _ in range(burst):
            draw = mixed(element, sent)
            time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2 ** 53) / rate
            place = owner * REGISTERS + (mixed(draw) % np.uint64(REGISTERS)).astype(np.int64)
            np.minimum.at(earliest, place, time)
            first = time == earliest[place]
            winner[place[first]] = element[first]
            sent += 1
        still = time < earliest.reshape(-1, REGISTERS).max(1)[owner]
        element, owner, rate, time = element[still], owner[still], rate[still], time[still]
        burst = min(2 * burst, 16)
    return winner.reshape(-1, REGISTERS)


def _sketch():
    """Per text: a digest of its words, and its band hashes (none for wordless texts)."""
    def chunk(words: list[list[bytes]]) -> list[tuple[bytes | None, np.ndarray]]:
        rows = signatures([shingles(w) for w in words]).reshape(-1, BANDS, ROWS)
        bands = np.zeros(rows.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(ROWS):
            bands = mixed(bands + rows[:, :, k], k)
        return [(text_digest(w), b.astype(np.int64) if w else b[:0].astype(np.int64)) for w, b in zip(words, bands)]

    def work(texts: pd.Series) -> pd.DataFrame:
        rows, part, size = [], [], 0
        for text in texts:
            part.append(fold_words(text))
            size += len(part[-1])
            if size > CHUNK_SHINGLES:
                rows += chunk(part)
                part, size = [], 0
        return pd.DataFrame(rows + chunk(part), columns=["digest", "bands"])
    return work


def text_digest(words: list[bytes]) -> bytes | None:
    """What texts of equal words have in common; None for wordless texts."""
    return xxhash.xxh3_128_digest(b" ".join(words)) if words else None


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, digest and the sorted distinct shingles of each text, as packed 32-bit hashes."""
    def make():
        def work(texts: pd.Series) -> pd.DataFrame:
            words = [*map(fold_words, texts)]
            return pd.DataFrame({"digest": [*map(text_digest, words)], "packed": [
                np.unique(shingles(w).astype(np.uint32)).tobytes() for w in words]})
        return work
    return docs.select("doc_id", per_text(make, "digest binary, packed binary")(utf8()).alias("s")).select("doc_id", "s.*")


def likely_in(docs: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``wanted``, and a few others whose hash is the same.

    The ids become a bitmap of bounded size, so other texts are dropped before
    any shuffle.  The more ids there are, the more other texts stay.  With
    ``left_anti`` the result is the rest of the rows.
    """
    bits = min(FILTER_BITS, 32 * max(wanted.count(), 1024))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits))
    parts = wanted.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("bitmap", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.getbit(byte, (at % 8).cast("int")) == 1
    return docs.join(F.broadcast(parts), (F.bitmap_bucket_number(place) == F.col("part")) & found, how)


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose doc_id is not in ``ids``; only texts that are likely in it get shuffled."""
    return likely_in(docs, ids, "left_anti").union(
        likely_in(docs, ids).join(ids, "doc_id", "left_anti").select(docs.columns))


@F.pandas_udf(BooleanType())
def alike(left: pd.Series, right: pd.Series) -> pd.Series:
    """Whether two packed shingle sets are similar enough."""
    def similar(a: bytes, b: bytes) -> bool:
        x, y = np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)
        if min(len(x), len(y)) < SIMILARITY * max(len(x), len(y)):
            return False
        common = len(np.intersect1d(x, y, assume_unique=True))
        return common >= SIMILARITY * (len(x) + len(y) - common)
    return pd.Series([similar(a, b) for a, b in zip(left, right)], dtype=bool)


def close_pairs(left: list[bytes], right: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``left`` and ``right`` of the packed shingle sets that are similar enough."""
    sets = [np.frombuffer(packed, np.uint32) for packed in (*left, *right)]
    sizes = np.array([len(s) for s in sets])
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = uses[column] > 1
    owner, column = np.repeat(np.arange(len(sets)), sizes)[several], (np.cumsum(uses > 1) - 1)[column[several]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)))
    for first in range(0, int((uses > 1).sum()), SLICE):
        part = slice(*np.searchsorted(column, [first, first + SLICE]))
        has = np.zeros((len(sets), SLICE), np.float32)
        has[owner[part], column[part] - first] = 1
        common += has[:len(left)] @ has[len(left):].T
    return np.nonzero(common >= SIMILARITY * (sizes[:len(left), None] + sizes[len(left):] - common))


def links_between_classes(placed: DataFrame, sets: DataFrame) -> DataFrame:
    """All links (a, b) between the classes of each bucket in ``placed`` (bucket, doc_id, class_id).

    Texts of a bucket's largest class are compared with the others only.
    """
    largest = placed.groupBy("bucket", "class_id").agg(F.count("*").alias("n")).groupBy("bucket").agg(
        F.max(F.struct("n", "class_id")).alias("most")).select("bucket", F.col("most.class_id").alias("largest"))
    rows = stored(placed.join(largest, "bucket").join(sets, "doc_id").select(
        "bucket", "doc_id", "class_id", "packed", (F.col("class_id") == F.col("largest")).alias("main")), "mixed-buckets")
    blocks = lambda main: F.ceil(F.greatest(
        F.count_if(main) / BLOCK_TEXTS, F.sum(F.when(main, F.octet_length("packed")).otherwise(0)) / BLOCK_BYTES))
    counts = rows.groupBy("bucket").agg(blocks(~F.col("main")).alias("others"), blocks(F.col("main")).alias("mains"))
    at = F.xxhash64("doc_id")
    dealt = rows.join(counts, "bucket").withColumn("block", F.when(
        F.col("main"), F.col("others") + F.pmod(at, "mains")).otherwise(F.pmod(at, "others")))
    met = F.sequence(F.lit(0).cast("long"), F.when(F.col("main"), F.col("others")).otherwise(F.col("others") + F.col("mains")) - 1)
    cells = dealt.withColumn("met", F.explode(met)).select(
        "bucket", F.least("block", "met").alias("low"), F.greatest("block", "met").alias("high"), "block", "doc_id", "class_id", "packed")

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        left, right = cell[cell["block"] == cell["low"]], cell[cell["block"] == cell["high"]]
        if left.empty or right.empty:
            return pd.DataFrame({"a": [], "b": []}, dtype=cell["doc_id"].dtype)
        i, j = close_pairs(list(left["packed"]), list(right["packed"]))
        a, b = left.iloc[i], right.iloc[j]
        apart = a["class_id"].to_numpy() != b["class_id"].to_numpy()
        return pd.DataFrame({"a": a["doc_id"].to_numpy()[apart], "b": b["doc_id"].to_numpy()[apart]})

    kind = placed.schema["doc_id"].dataType.simpleString()
    return stored(cells.groupBy("bucket", "low", "high").applyInPandas(compare, f"a {kind}, b {kind}").distinct(), "links")


def merge_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Classes (doc_id, class_id) after joining those that ``links`` (a, b) connect.

    Every class takes the smallest class linked to it, directly or through
    the class it took before, until nothing changes.
    """
    of = lambda side: classes.select(F.col("doc_id").alias(side), F.col("class_id").alias(f"class_{side}"))
    pairs = links.join(of("a"), "a").join(of("b"), "b").select("class_a", "class_b").where("class_a != class_b")
    pairs = stored(pairs.union(pairs.select("class_b", "class_a")).distinct(), "class-links")
    best = pairs.groupBy(F.col("class_a").alias("old")).agg(F.min("class_b").alias("new")).withColumn("new", F.least("old", "new"))
    best = stored(best, "class-roots")
    while True:
        to = best.select(F.col("old").alias("class_b"), F.col("new").alias("near"))
        near = pairs.join(to, "class_b").groupBy(F.col("class_a").alias("old")).agg(F.min("near").alias("near"))
        jump = best.select(F.col("old").alias("new"), F.col("new").alias("next"))
        better = stored(best.join(near, "old").join(jump, "new").select(
            "old", F.least("new", "near", "next").alias("new"), F.col("new").alias("before")), "class-roots")
        best = better.select("old", "new")
        if better.where("new != before").isEmpty():
            break
    return classes.join(best.withColumnRenamed("old", "class_id"), "class_id", "left").select(
        "doc_id", F.coalesce("new", "class_id").alias("class_id"))


def link_classes(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Classes (doc_id, class_id) of the documents in ``members`` (bucket, doc_id, shared)."""
    classes = stored(members.select("doc_id").distinct().withColumn("class_id", F.col("doc_id")), "classes")
    before = None
    while True:
        placed = members.join(classes, "doc_id")
        sizes = placed.groupBy("bucket", "class_id").agg(
            F.count("*").alias("n"), F.min(F.struct(-F.col("shared"), "doc_id")).alias("central"))
        pivots = stored(sizes.groupBy("bucket").agg(F.min(F.struct("n", "central", "class_id")).alias("p"), F.count("*").alias("n"),
                                                     ((F.sum("n").cast("double") ** 2 - F.sum(F.col("n").cast("double") ** 2)) / 2).alias("left"))
                        .where("n > 1").select("bucket", F.col("p.central.doc_id").alias("pivot"), F.col("p.class_id").alias("pivot_class"), "left"), "pivots")
        left = pivots.agg(F.sum("left")).first()[0]
        if left is None:
            return classes
        if before is not None and (left < FEW_PAIRS or left > before / 2):
            mixed = placed.join(pivots.select("bucket"), "bucket", "left_semi")
            return stored(merge_classes(classes, links_between_classes(mixed, sets)), "classes")
        before = left
        pairs = (placed.join(pivots, "bucket").where("class_id != pivot_class")
                 .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())
        side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("packed").alias(f"packed_{name}"))
        links = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                       .where(alike("packed_a", "packed_b")).select("a", "b"), "links")
        classes = stored(merge_classes(classes, links), "classes")
        compared = pivots.select("bucket", F.col("pivot").alias("doc_id"))
        members = stored(members.join(pivots.select("bucket"), "bucket", "left_semi")
                         .join(compared, ["bucket", "doc_id"], "left_anti"), "buckets")


def text_classes(docs: DataFrame) -> DataFrame:
    """doc_id, digest and class of every row of ``docs`` (doc_id, text).

    ``class_id`` and ``class_digest`` are those of the class's first text: the one
    with the smallest id, of several with that id the one with the smallest
    digest.  Distinct texts are numbered and compared by number, so rows may share
    an id.  Rows without words or id have no class of others and no class_digest.
    """
    docs = docs.select("doc_id", "text")
    sketch = per_text(_sketch, "digest binary, bands array<long>")(utf8())
    sketches = stored(docs.select("doc_id", sketch.alias("s")).select("doc_id", "s.*"), "signatures")
    firsts = stored(sketches.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")).withColumn(
        "doc_id", F.monotonically_increasing_id()), "distinct-texts")
    entries = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = entries.join(shared, "bucket")
    central = members.groupBy("doc_id").agg(F.sum("n").alias("shared"))
    members = stored(members.drop("n").join(central, "doc_id"), "buckets")
    wanted = firsts.join(members.select("doc_id").distinct(), "doc_id", "left_semi").select(
        "digest", F.col("id").alias("doc_id"), F.col("doc_id").alias("number"))
    wanted = stored(wanted, "wanted-texts")
    found = shingle_sets(likely_in(docs, wanted.select("doc_id"))).join(wanted, ["doc_id", "digest"])
    sets = stored(found.select(F.col("number").alias("doc_id"), "packed").dropDuplicates(["doc_id"]), "shingles")
    linked = link_classes(members, sets)
    classes = firsts.select("doc_id", "digest", "id").join(linked, "doc_id", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id"))
    names = classes.groupBy("class_id").agg(F.min(F.struct("id", "digest")).alias("name"))
    named = classes.join(names, "class_id").select("digest", F.col("name.id").alias("class_id"), F.col("name.digest").alias("class_digest"))
    return sketches.where("doc_id is not null").select("doc_id", "digest").join(named, "digest", "left").withColumn(
        "class_id", F.coalesce("class_id", "doc_id")).unionByName(
        sketches.where("doc_id is null").select("doc_id", "digest"), allowMissingColumns=True)


def duplicate_classes(docs: DataFrame) -> DataFrame:
    """doc_id and class_id, the smallest id of its class, of every row of ``docs`` (doc_id, text)."""
    return text_classes(docs).select("doc_id", "class_id")


def remove_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each class, the one with the smallest id, with all its columns.

    Rows that share an id are told apart by their text.  Rows with a null id and
    wordless texts all stay.
    """
    classes = stored(text_classes(docs).where("doc_id is not null"), "text-classes")
    others = classes.where("class_id != doc_id").select("doc_id")
    repeated = stored(classes.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1").select("doc_id"), "repeated-ids")
    if repeated.isEmpty():
        return without(docs, others)
    digest = per_text(lambda: lambda texts: pd.DataFrame({"digest": [text_digest(fold_words(t)) for t in texts]}), "digest binary")
    rows = docs.join(repeated, "doc_id", "left_semi").select(F.struct(*docs.columns).alias("row"), digest(utf8()).alias("d"))
    rows = stored(rows.select("row", F.col("row.doc_id").alias("doc_id"), "d.digest"), "repeated-rows")
    first = classes.where("class_id = doc_id and class_digest = digest").select("doc_id", "digest").distinct()
    kept = rows.where("digest is null").unionByName(
        rows.join(first, ["doc_id", "digest"], "left_semi").dropDuplicates(["doc_id", "digest"]))
    return without(docs, others.union(repeated)).union(kept.select("row.*"))


def document_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_table(spark, base, "documents"))
