"""Toxicity scores from weak supervision.

Insults change with language, time and spelling, and hand labels are noisy.
So many weak voters look at each labelled text: word lists, writing patterns
and word beginnings that prevail in texts people marked as toxic.  A generative
label model estimates by expectation maximisation how often each voter (the
people's own label is one of them) fires on toxic and on clean texts, and
counts voters that err together less.  Its posterior labels train a linear
classifier over the voters; the people's label is no input of a score.

Null and empty texts get the score of a text on which no voter fires; repeated
rows get equal scores; without any usable label every score is 0.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordqa.llm.texts import per_text, remainder, stored
from recordqa.sources.tables import read_table

# Labelled texts the model learns from, at most about this many.
MAX_LEARNING_ROWS = 12_000
MAX_BEGINNINGS = 200
BEGINNING_LETTERS = (3, 4, 5, 6, 8, 10)
TOXIC_FROM = 0.3
CACHED_WORDS = 150_000
# Two voters repeat each other if their errors within a class correlate this much.
REPEATS_FROM = 0.15

# Common insults by language, one voter each.
INSULTS = [
    {"idiot", "moron", "stupid", "loser", "scum", "trash", "pathetic", "worthless", "disgusting", "dumb"},
    {"idiot", "dumm", "arschloch", "trottel", "abschaum", "wertlos", "widerlich", "blöd"},
    {"idiot", "imbécile", "stupide", "connard", "débile", "ordure", "dégoûtant", "crétin"},
    {"idiota", "imbécil", "estúpido", "basura", "asqueroso", "inútil", "tonto", "cabrón"},
]
PATTERNS = [re.compile(p) for p in (r"[!?]{3}", r"\b[A-Z]{4,} [A-Z]{4,}\b", r"(?i)\b(you|du|tu|vous) (\w+ ){0,2}\w+!")]
WORD = re.compile(r"[^\W\d_]+")


REPEATED = "+"


def beginnings(word: str) -> list[str]:
    return [word[:n] for n in BEGINNING_LETTERS if n <= len(word)]


def text_beginnings(text: str | None) -> list[str]:
    """The beginnings of a text's distinct words; those of two words or more also with REPEATED."""
    found = Counter(s for word in set(WORD.findall((text or "").lower())) for s in beginnings(word))
    return [*found, *(s + REPEATED for s, n in found.items() if n > 1)]


class Voters:
    """Which voters fire on a text: beginnings first, then word lists, then patterns."""

    def __init__(self, starts: list[str]) -> None:
        names = [*starts, *(f"list {i}" for i in range(len(INSULTS)))]
        self.place = {name: i for i, name in enumerate(names)}
        self.watched = {start.removesuffix(REPEATED) for start in starts}
        self.size = len(names) + len(PATTERNS)
        self.known: dict[str, tuple[str, ...]] = {}

    def _signs(self, word: str) -> tuple[str, ...]:
        """Watched beginnings of a word and the lists that hold it."""
        lists = (f"list {i}" for i, words in enumerate(INSULTS) if word in words)
        return (*(s for s in beginnings(word) if s in self.watched), *lists)

    def __call__(self, text: str | None) -> list[int]:
        text, found = text or "", []
        for word in set(WORD.findall(text.lower())):
            signs = self.known.get(word)
            if signs is None:
                if len(self.known) >= CACHED_WORDS:
                    self.known.clear()
                signs = self.known[word] = self._signs(word)
            if signs:
                found += signs
        counts = Counter(found)
        names = [*counts, *(sign + REPEATED for sign, n in counts.items() if n > 1)]
        first = self.size - len(PATTERNS)
        return [*(self.place[name] for name in names if name in self.place),
                *(first + i for i, pattern in enumerate(PATTERNS) if pattern.search(text))]


@dataclass
class ToxicityModel:
    """Word beginnings that vote, and the linear classifier over all voters."""

    starts: list[str]
    weights: np.ndarray
    bias: float


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """text and toxic of about ``max_rows`` labelled documents, picked by a hash of the id."""
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    share = min(1.0, max_rows / max(known.count(), 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")


def toxic_beginnings(sample: DataFrame) -> list[str]:
    """Word beginnings far more common in texts labelled toxic, the most telling first."""
    def count(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label else clean).update(text_beginnings(text))
            for counter, column in ((toxic, 0), (clean, 1)):
                n = np.fromiter(counter.values(), np.int64, len(counter))
                yield pd.DataFrame({"start": list(counter), "toxic": n * (column == 0), "clean": n * column})

    totals = sample.agg(F.sum(F.expr("int(toxic = 1)")), F.count("*")).first()
    n_toxic, n_clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    lift = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    found = (sample.mapInPandas(count, "start string, toxic long, clean long")
             .groupBy("start").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .where(F.col("toxic") >= max(3, 0.003 * n_toxic)).where(lift > 1.5)
             .orderBy(F.desc(F.round(F.col("toxic") * lift, 6)), F.length("start"), "start")
             .limit(20 * MAX_BEGINNINGS).toPandas()["start"])
    chosen: list[str] = []
    for start in found:
        if len(chosen) < MAX_BEGINNINGS and not start.startswith(tuple(chosen)):
            chosen.append(start)
    return chosen


def posterior_labels(fired: np.ndarray, given: np.ndarray, steps: int = 25) -> np.ndarray:
    """Probability that each text is toxic, from all voters and the given labels.

    ``fired`` has a row per text and a column per voter.  Each step estimates
    the voters' firing rates per class and their correlation within the
    classes; a voter's say is divided by how many voters repeat it:
    insults of one language come together, and are silent together in the others.
    """
    votes = np.column_stack([fired, given]).astype(np.float64)
    belief = np.where(given > 0, 0.995, 0.005)
    for _ in range(steps):
        prior = np.clip(belief.mean(), 1e-4, 1 - 1e-4)
        toxic = (belief @ votes + 0.05) / (belief.sum() + 1)
        clean = ((1 - belief) @ votes + 0.05) / ((1 - belief).sum() + 1)
        rest = votes - np.outer(belief, toxic) - np.outer(1 - belief, clean)
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-9
        alike = rest.T @ rest / np.outer(spread, spread)
        alike[alike < REPEATS_FROM] = 0
        np.fill_diagonal(alike, 1)
        say = 1 / alike.sum(1)
        odds = (np.log(prior / (1 - prior)) + votes @ (say * np.log(toxic / clean))
                + (1 - votes) @ (say * np.log((1 - toxic) / (1 - clean))))
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_linear(inputs: np.ndarray, target: np.ndarray, steps: int = 30) -> tuple[np.ndarray, float]:
    """Ridge logistic regression on soft labels by Newton's method."""
    x = np.column_stack([inputs.astype(np.float64), np.ones(len(inputs))])
    ridge = np.full(x.shape[1], 0.1)
    ridge[-1] = 1e-6
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + np.diag(ridge)
        weights += np.linalg.solve(curve, x.T @ (target - p) - ridge * weights)
    return weights[:-1], float(weights[-1])


def learn_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LEARNING_ROWS) -> ToxicityModel:
    """Learn from the documents that ``labels`` (doc_id, toxic) covers."""
    sample = stored(labelled_sample(docs, labels, max_rows), "toxicity-sample")
    starts = toxic_beginnings(sample)

    def vote():
        voters = Voters(starts)
        return lambda texts: pd.DataFrame({"fired": [voters(t) for t in texts]})

    rows = sample.select("toxic", per_text(vote, "fired array<int>")("text").alias("v")).select(
        "toxic", "v.fired").toPandas()
    if not len(rows):
        return ToxicityModel([], np.zeros(Voters([]).size), -np.inf)
    fired = np.zeros((len(rows), Voters(starts).size), bool)
    for i, hits in enumerate(rows["fired"]):
        fired[i, hits] = True
    weights, bias = fit_linear(fired, posterior_labels(fired, rows["toxic"].to_numpy() > 0))
    return ToxicityModel(starts, weights, bias)


def toxicity_column(model: ToxicityModel):
    """Column function: the score of a text, from 0 to 1."""
    def make():
        voters = Voters(model.starts)

        def work(texts: pd.Series) -> pd.DataFrame:
            odds = np.array([model.weights[voters(t)].sum() + model.bias for t in texts], np.float64)
            return pd.DataFrame({"score": 1 / (1 + np.exp(-np.clip(odds, -700, 700)))})
        return work

    return per_text(make, "score double")


def remove_toxic(docs: DataFrame, model: ToxicityModel, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``toxic_from``, with all their columns."""
    return (docs.withColumn("_toxicity", toxicity_column(model)("text"))
            .where(F.col("_toxicity.score") < toxic_from).drop("_toxicity"))


def learn_from_table(spark: SparkSession, base: str, docs: DataFrame) -> ToxicityModel:
    """Learn from the label table, leaving a quarter of the ids for evaluation."""
    return learn_toxicity(docs, read_table(spark, base, "labels").where(remainder("doc_id", 4) != 2))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score and decision of every document."""
    docs = read_table(spark, base, "documents")
    scored = docs.select("doc_id", toxicity_column(learn_from_table(spark, base, docs))("text").alias("t"))
    return scored.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "t.score",
                         (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"))
