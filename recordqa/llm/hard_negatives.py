"""Hard negatives: for an anchor and its positive, rows of other labels that score nearly as high.

The score of two rows is the inner product of their vectors.  A search has query
rows, each with windows: ranges of scores from which the first ``k`` rows are
wanted, of the query's own label or of others.

Every task searches a share of all rows, batch after batch, for one group of
queries.  A batch gets an inverted index that lists the rows of each slab of
dimensions; a row's last slabs are omitted once the norm of what is left cannot
add much to the scores asked for.  Scores are added up slab by slab, and what a pair has not yet counted is
bounded by the norms left on both sides.  A threshold then falls from the top of
the windows; pairs whose bound reaches it are scored in full, the others wait.
It stops for a query as soon as its windows are full, and what they hold is the
least that later batches must reach.

Rows with a null label, a null vector, or a null, NaN or infinite component take
no part.  Shorter vectors count as ended by zeros.  Rows that share an id each
take part, but never as each other's positives; equal scores go by smaller id.
Scores are exact up to 2^53.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from recordqa.llm.texts import stored

SLAB = 8
QUERIES_TOGETHER = 8192
QUERIES_AT_ONCE = 512
LEVELS = 6
PAIRS_AT_ONCE = 100_000
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
BAND = (30, 90)


def whole_numbers(vector: Column, scale: int = SCALE) -> Column:
    """The vector with each component times ``scale``, rounded down; NaN and infinity stay."""
    return F.transform(vector, lambda x: F.when(is_finite(x), F.floor(x.cast("double") * scale)).otherwise(x.cast("double")))


def is_finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) < float("inf"))


def usable(rows: DataFrame) -> DataFrame:
    """id, label and vector of the rows that can take part."""
    complete = F.forall("vector", lambda x: x.isNotNull() & is_finite(x))
    return rows.select("id", "label", "vector").where(F.col("id").isNotNull() & F.col("label").isNotNull() & complete)


def suffix_norms(vectors: np.ndarray) -> np.ndarray:
    """Norm of each row from the start of each slab to its end, and 0 after the last."""
    squares = np.add.reduceat(vectors ** 2, np.arange(0, vectors.shape[1], SLAB), axis=1)
    return np.sqrt(np.column_stack([squares[:, ::-1].cumsum(axis=1)[:, ::-1], np.zeros(len(vectors))]))


class BatchIndex:
    """Inverted index from slabs of dimensions to the rows of one batch."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.norms = suffix_norms(vectors)

    def bounds(self, queries: np.ndarray, omitted: float) -> np.ndarray:
        """For each query and row, a number that their score does not exceed.

        A row is listed in a slab only if the norms from there on could add more
        than ``omitted`` to a score.
        """
        norms = suffix_norms(queries)
        known = np.zeros((len(queries), len(self.ids)))
        last = np.zeros(len(self.ids), np.int64)
        longest = norms.max(axis=0)
        for slab in range(norms.shape[1] - 1):
            listed = np.flatnonzero(self.norms[:, slab] * longest[slab] > omitted)
            if not len(listed):
                break
            part = slice(slab * SLAB, (slab + 1) * SLAB)
            known[:, listed] += queries[:, part] @ self.vectors[listed, part].T
            last[listed] = slab + 1
        return known + norms[:, last] * self.norms[np.arange(len(last)), last] + 1e-6 * (1 + longest[0])


class Windows:
    """The first ``k`` rows found so far for every window of a group of queries."""

    def __init__(self, low: list[list[float]], high: list[list[float]], k: int) -> None:
        self.k = k
        self.sizes = np.array([*map(len, low)])
        self.first = np.cumsum(self.sizes) - self.sizes
        self.floor, self.high = np.concatenate(low), np.concatenate(high)
        self.found = pd.DataFrame({"window": [], "score": [], "id": []}, dtype="int64")

    def needed(self) -> np.ndarray:
        """Per query, the lowest score that could still enter one of its windows."""
        return np.minimum.reduceat(self.floor, self.first)

    def top(self) -> np.ndarray:
        """Per query, the highest score that its windows take."""
        return np.maximum.reduceat(self.high, self.first)

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in scored rows, keep the first k of each window."""
        times = self.sizes[query]
        window = np.repeat(self.first[query], times) + np.arange(times.sum()) - np.repeat(times.cumsum() - times, times)
        score, ids = np.repeat(score, times), np.repeat(ids, times)
        fits = (score >= self.floor[window]) & (score <= self.high[window])
        new = pd.DataFrame({"window": window[fits], "score": score[fits].astype(np.int64), "id": ids[fits]})
        self.found = first_rows(pd.concat([self.found, new]), ["window"], self.k)
        full = self.found.groupby("window")["score"].agg(["size", "min"])
        full = full[full["size"] == self.k]
        self.floor[full.index] = np.maximum(self.floor[full.index], full["min"])


def first_rows(rows: pd.DataFrame, by: list[str], k: int) -> pd.DataFrame:
    """The k rows with the highest score of each group, equal scores by smaller id."""
    order = rows.assign(falling=-rows["score"]).sort_values([*by, "falling", "id"]).drop(columns="falling")
    return order[order.groupby(by).cumcount() < k]


def search_batch(index: BatchIndex, queries: pd.DataFrame, vectors: np.ndarray, windows: Windows, same_label: bool) -> None:
    """Let the threshold fall until no row of the batch can enter a window any more."""
    floor = windows.needed()
    least = floor.min()
    bounds = index.bounds(vectors, least / 8 if 0 < least < np.inf else 0.0)
    wanted = (queries["label"].to_numpy()[:, None] == index.labels) == same_label
    if same_label:
        wanted &= queries["id"].to_numpy()[:, None] != index.ids
    top = np.minimum(windows.top(), np.where(wanted, bounds, -np.inf).max(axis=1))
    bottom = np.where(wanted, bounds, np.inf).min(axis=1)
    for level in range(LEVELS - 1, -1, -1):
        low = np.maximum(windows.needed(), bottom)
        threshold = low + np.where(top > low, top - low, 0) * level / LEVELS
        query, row = np.nonzero(wanted & (bounds >= threshold[:, None]))
        wanted[query, row] = False
        for at in range(0, len(query), PAIRS_AT_ONCE):
            q, r = query[at:at + PAIRS_AT_ONCE], row[at:at + PAIRS_AT_ONCE]
            windows.add(q, np.einsum("ij,ij->i", vectors[q], index.vectors[r]), index.ids[r])


def matrix(column: pa.Array, dims: int) -> np.ndarray:
    """Rows of a list column, filled up with zeros to ``dims`` components."""
    values, sizes = column.flatten().to_numpy(zero_copy_only=False), column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), dims))
    out[np.arange(dims) < sizes[:, None]] = values
    return out


def search(rows: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """query, window (from 0), score, id: the first ``k`` of ``rows`` in each window.

    ``rows`` have id, label and vector; ``queries`` also a unique ``query`` number
    and the bounds of their windows, ``low`` and ``high``, both inclusive.
    """
    dims = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    groups = max(1, -(-queries.count() // QUERIES_TOGETHER))
    shares = max(1, -(-rows.sparkSession.sparkContext.defaultParallelism // groups))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        parts, searches = [], None
        for batch in batches:
            is_row = batch["query"].is_null().to_numpy(zero_copy_only=False)
            n = int((~is_row).sum())
            if n:
                parts.append(batch.slice(0, n))
            if n == len(batch):
                continue
            if searches is None:
                searches = [*started(parts)]
            batch = batch.slice(n)
            index = BatchIndex(batch["id"].to_numpy(), batch["label"].to_numpy(), matrix(batch["vector"], dims))
            for asked, vectors, windows in searches:
                search_batch(index, asked, vectors, windows, same_label)
        for asked, _, windows in searches or ():
            query = np.repeat(np.arange(len(asked)), windows.sizes)[windows.found["window"]]
            yield pa.RecordBatch.from_arrays([
                pa.array(asked["query"].to_numpy()[query], pa.int64()),
                pa.array(windows.found["window"].to_numpy() - windows.first[query], pa.int32()),
                *(pa.array(windows.found[c].to_numpy(), pa.int64()) for c in ("score", "id"))],
                ["query", "window", "score", "id"])

    def started(parts: list[pa.RecordBatch]) -> Iterator[tuple[pd.DataFrame, np.ndarray, Windows]]:
        for part in parts:
            for at in range(0, len(part), QUERIES_AT_ONCE):
                some = part.slice(at, QUERIES_AT_ONCE)
                asked = pd.DataFrame({c: some[c].to_numpy() for c in ("query", "id", "label")})
                yield asked, matrix(some["vector"], dims), Windows(some["low"].to_pylist(), some["high"].to_pylist(), k)

    def dealt(df: DataFrame, group: Column, share: Column) -> DataFrame:
        return (df.withColumn("group", group).withColumn("share", share)
                .select((F.col("group") * shares + F.col("share")).cast("int").alias("part"), "query",
                        *(F.col(c).cast("long").alias(c) for c in ("id", "label")),
                        *(F.col(c).cast("array<double>").alias(c) for c in ("vector", "low", "high"))))

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))
    asked = dealt(queries, F.pmod(F.xxhash64("query"), F.lit(groups)), F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    nothing = rows.withColumns({"query": F.lit(None).cast("long"), "low": F.lit(None), "high": F.lit(None)})
    searched = dealt(nothing, everywhere, F.pmod(F.xxhash64("id"), F.lit(shares)))
    found = (asked.unionByName(searched).repartitionById(groups * shares, "part")
             .sortWithinPartitions(F.col("query").desc_nulls_last())
             .drop("part").mapInArrow(run, "query long, window int, score long, id long"))
    best = W.partitionBy("query", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   band: tuple[int, int] = BAND) -> DataFrame:
    """For each anchor and each of its first positives, the first negatives in the band.

    ``rows`` and ``anchors`` have id, label and a vector of whole numbers.  The
    positives of an anchor are the rows of its label with the highest scores; the
    negatives have another label and between ``band`` hundredths of the positive's
    score.  Anchors without positives, and positives without negatives, have no rows.
    """
    rows = stored(usable(rows), "vectors")
    anchors = stored(usable(anchors).withColumn("query", F.monotonically_increasing_id()), "anchors")
    every = anchors.withColumns({"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))})
    found = stored(search(rows, every, positives, same_label=True), "positives")
    limits = found.groupBy("query").agg(F.sort_array(F.collect_list(F.struct(
        "rank", F.ceil(F.col("score") * band[0] / 100).cast("double").alias("low"),
        F.floor(F.col("score") * band[1] / 100).cast("double").alias("high")))).alias("limits"))
    asked = stored(anchors.join(limits, "query").select("query", "id", "label", "vector", "limits.low", "limits.high"),
                   "windows")
    chosen = search(rows, asked, negatives, same_label=False).select(
        "query", (F.col("window") + 1).alias("positive"), "rank", F.col("id").alias("negative_id"),
        F.col("score").alias("negative_score"))
    pairs = found.select("query", F.col("rank").alias("positive"), F.col("id").alias("positive_id"),
                         F.col("score").alias("positive_score"))
    return (chosen.join(pairs, ["query", "positive"]).join(anchors.select("query", F.col("id").alias("anchor_id")), "query")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
