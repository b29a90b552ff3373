"""Hard negatives equal a plain search over all pairs."""

import math
import random

import numpy as np
import pytest

from recordqa.llm import hard_negatives as hn

SCHEMA = "id long, label int, vector array<float>, query string, part int"


def plain_negatives(rows, is_anchor, k_positives=5, k_negatives=10):
    """The definition, over all pairs of (id, label, vector) rows."""
    rows = [(i, label, [math.floor(256 * float(np.float32(x))) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, a in filter(lambda r: is_anchor(r[0]), rows):
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, other, v in rows)
        for minus, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:k_positives]:
            fits = [s for s in scored if s[2] != label and -30 * minus <= -100 * s[0] <= -90 * minus][:k_negatives]
            out += [(anchor, positive, rank, i, -minus, -score) for rank, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


def found(spark, rows, is_anchor):
    df = spark.createDataFrame([(*r, "clash", 1) for r in rows], SCHEMA).repartition(3)
    df = df.withColumn("vector", hn.whole_numbers("vector"))
    return sorted(tuple(r) for r in hn.hard_negatives(df, df.where(is_anchor)).collect())


@pytest.mark.parametrize("dims, spread", [(20, 1.0), (3, 0.01), (64, 0.2)])
def test_equals_plain_search(spark, dims, spread):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(4, dims))
    rows = [(i, int(label), (centres[label] * 0.3 + rng.normal(size=dims) * spread).tolist())
            for i, label in enumerate(rng.integers(0, 4, 900))]
    assert found(spark, rows, "id % 50 = 0") == plain_negatives(rows, lambda i: i % 50 == 0)


def test_small_batches_and_groups_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(hn, "QUERIES_TOGETHER", 7)
    rng = random.Random(3)
    rows = [(i, rng.randrange(3), [rng.random() for _ in range(9)]) for i in range(300)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "13")
    try:
        assert found(spark, rows, "id % 10 = 0") == plain_negatives(rows, lambda i: i % 10 == 0)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_odd_rows(spark):
    vector = [0.5, 0.25]
    rows = [(0, 1, vector), (1, 1, vector), (2, 1, vector), (3, None, vector), (4, 2, None), (5, 2, [0.5, None]),
            (6, 2, [float("nan"), 1.0]), (7, 2, [float("inf"), 1.0]), (8, 2, []), (9, 2, [0.4]), (10, 2, [0.4]),
            (11, 3, vector), (12, 4, [-0.5, -0.5]), (13, 4, [0.5, 0.1])]
    expected = plain_negatives(rows, lambda i: True)
    assert expected and found(spark, rows, "true") == expected


def test_no_rows_no_anchors_and_lone_labels(spark):
    assert found(spark, [], "true") == []
    assert found(spark, [(1, 1, [1.0])], "false") == []
    assert found(spark, [(1, 1, [1.0]), (2, 2, [0.5])], "true") == []
