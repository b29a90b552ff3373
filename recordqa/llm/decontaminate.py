"""Benchmark decontamination with a generalised suffix automaton.

All test items, normalised to lower-case words, go into one automaton.  Each
document's words stream through it once; the automaton keeps the longest
match that ends at the current word, so every passage shared with a test item
is found whatever its start.  A window is ten consecutive words of an item, or
the whole item if it has fewer.

Null or wordless texts match nothing, null or wordless items add nothing;
items that repeat are all reported.  The automaton is sent to every executor,
and ``MAX_ITEM_BYTES`` of text take under 1 GB.  Larger sets are split into parts
of whole items; the documents pass one automaton after the other, and the matches
of each document are merged.  No window crosses items, so the result is the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from recordqa.llm.texts import per_text, stored, utf8
from recordqa.sources.tables import read_table

WINDOW = 10
MAX_ITEM_BYTES = 8_000_000

# Bytes of a word stay (A-Z in lower case); every other ASCII character separates words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32
             for c in range(256))


def fold_words(text: bytes) -> list[bytes]:
    """Normalised words of a UTF-8 text."""
    return text.translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> None:
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.long_items: dict[int, set[str]] = {}
        self.short_items: dict[int, list[tuple[int, str]]] = {}
        for item, words in items:
            state = 0
            for i, word in enumerate(words):
                state = self.next[state][word]
                if i + 1 >= window:
                    state = self._holding(state, window)
                    self.long_items.setdefault(state, set()).add(item)
            if 0 < len(words) < window:
                self.short_items.setdefault(state, []).append((len(words), item))
        self.short_above = [self._above(s) for s in range(len(self.next))] if self.short_items else None

    def _extend(self, last: int, word: bytes) -> int:
        """Add a word after state ``last``; the state of the longer text."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            known = self.next[state][word]
            exact = self.length[known] == self.length[state] + 1
            self.link[new] = known if exact else self._split(state, word, known)
        return new

    def _state(self, edges: dict[bytes, int], length: int, link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, known: int) -> int:
        """Give the shorter texts of ``known`` a state of their own."""
        copy = self._state(dict(self.next[known]), self.length[state] + 1, self.link[known])
        self.link[known] = copy
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _holding(self, state: int, length: int) -> int:
        """The state that holds the last ``length`` words of a state's texts."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def _above(self, state: int) -> list[tuple[int, str]]:
        found = []
        while state > 0:
            found += self.short_items.get(state, [])
            state = self.link[state]
        return found

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside occurring windows, merged, and the items they come from."""
        edges, link, length, window = self.next, self.link, self.length, self.window
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = size = 0
        for i, word in enumerate(words):
            to = edges[state].get(word)
            while to is None and state:
                state = link[state]
                size = length[state]
                to = edges[state].get(word)
            if to is None:
                continue
            state = to
            size += 1
            reach = 0
            if size >= window:
                items |= self.long_items[self._holding(state, window)]
                reach = size
            elif self.short_above:
                for n, item in self.short_above[state]:
                    if n <= size:
                        items.add(item)
                        reach = max(reach, n)
            if size >= window and self.short_above:
                items.update(item for n, item in self.short_above[state] if n <= size)
            if reach:
                begin = i + 1 - reach
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, i + 1))
        return spans, items


def item_parts(items: DataFrame) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The columns item_id and text as lists of ids and words, each of at most ``MAX_ITEM_BYTES`` of text.

    An item is never split, so a larger one is a part of its own.  There is always a first part.
    """
    usable = items.where("text is not null").select(F.col("item_id").cast("string"), utf8().alias("text"))
    part, size = [], 0
    for row in usable.toLocalIterator():
        if part and size + len(row.text) > MAX_ITEM_BYTES:
            yield part
            part, size = [], 0
        part.append((row.item_id or "", fold_words(bytes(row.text))))
        size += len(row.text)
    yield part


def contamination_column(spark: SparkSession, automaton: ItemAutomaton):
    """Column function: word counts, hit spans and matched items of a text."""
    sent = spark.sparkContext.broadcast(automaton)

    def make():
        def work(texts: pd.Series) -> pd.DataFrame:
            rows = []
            for text in texts:
                words = fold_words(text)
                spans, items = sent.value.match(words)
                rows.append((len(words), sum(end - begin for begin, end in spans),
                             [place for span in spans for place in span], sorted(items)))
            return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])
        return work

    return per_text(make, "n_words long, n_hit long, spans array<long>, items array<string>")


def merge_spans(parts: list[list[int]]) -> list[int]:
    """Spans of several parts, start and end in turn, with those that touch made one."""
    merged: list[int] = []
    for begin, end in sorted((p[i], p[i + 1]) for p in parts for i in range(0, len(p), 2)):
        if merged and begin <= merged[-1]:
            merged[-1] = max(merged[-1], end)
        else:
            merged += [begin, end]
    return merged


@F.pandas_udf(StructType().add("n_hit", LongType()).add("spans", ArrayType(LongType())))
def merged(parts: pd.Series) -> pd.DataFrame:
    spans = [merge_spans(list(row)) for row in parts]
    return pd.DataFrame({"n_hit": [sum(s[1::2]) - sum(s[::2]) for s in spans], "spans": spans})


def with_matches(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` and a column _match: n_words, n_hit, spans (start and end word of each in turn) and items."""
    spark, parts = docs.sparkSession, item_parts(items)
    part, following = next(parts), next(parts, None)
    if following is None:
        return docs.withColumn("_match", contamination_column(spark, ItemAutomaton(part, window))(utf8()))
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = None
    while part is not None:
        column = contamination_column(spark, ItemAutomaton(part, window))
        matches = rows.select("_row", column(utf8()).alias("m")).select("_row", "m.*")
        # The first part has a match of every row, since it also brings the word counts.
        found = stored(matches, "matches") if found is None else found.union(stored(matches.where("n_hit > 0"), "matches"))
        part, following = following, next(parts, None)
    whole = found.groupBy("_row").agg(
        F.first("n_words").alias("n_words"), F.collect_list("spans").alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    whole = whole.withColumn("hit", merged("spans")).select(
        "_row", F.struct("n_words", "hit.n_hit", "hit.spans", "items").alias("_match"))
    return rows.join(whole, "_row").drop("_row")


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, n_hit, spans (start and end word of each in turn) and items of every row."""
    return with_matches(docs.select("doc_id", "text"), items, window).select("doc_id", "_match.*")


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the spans and what stands between them."""
    folded, place, at = text.translate(FOLD), 0, []
    for word in folded.split():
        place = folded.index(word, place)
        at.append((place, place + len(word)))
        place += len(word)
    out, done = [], 0
    for begin, end in spans:
        out.append(text[done:at[begin][0]])
        done = at[end - 1][1]
    return b"".join([*out, text[done:]])


@F.pandas_udf(StringType())
def without_spans(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if text is None else cut_spans(text, list(zip(s[::2], s[1::2]))).decode("utf-8", "replace")
                      for text, s in zip(texts, spans)], dtype=object)


def remove_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW,
                         max_coverage: float = 0.5) -> DataFrame:
    """The rows of ``docs`` without passages shared with the items.

    Matching spans are cut out of the text; a document of which they cover more
    than ``max_coverage`` is dropped.  All columns stay; other texts keep every
    character.
    """
    found = with_matches(docs, items, window).where(F.col("_match.n_hit") <= max_coverage * F.col("_match.n_words"))
    matching = F.when(F.size("_match.spans") > 0, utf8())
    return found.withColumn("text", F.coalesce(without_spans(matching, "_match.spans"), "text")).drop("_match")


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Per document, how many words and which benchmark items it shares."""
    found = find_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"))
