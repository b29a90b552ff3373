"""Near duplicates: classes against all pairs, the similarity estimate, and odd rows."""

import random

import numpy as np

from recordqa.llm import near_duplicates as nd


def brute_force_classes(texts):
    sets = {i: {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} for i, t in texts.items() if (w := (t or "").lower().split())}
    classes = {i: i for i in texts}
    for a in sets:
        for b in sets:
            if a < b and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = {i: new if c == old else c for i, c in classes.items()}
    return classes


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    pool = rng.integers(1, 2 ** 62, 3000).astype(np.uint64)
    rows = nd.signatures([pool[:2000], pool[500:2500], pool[:1]] * 20)
    assert abs(np.mean(rows[0] == rows[1]) - 0.6) < 0.2 and (rows[0] == rows[3]).all() and (rows[2] == pool[0]).all()


def test_classes_equal_all_pairs(spark):
    rng = random.Random(4)
    texts = {}
    for group in range(12):  # chains of copies that drift away from the first one
        words = [f"w{rng.randrange(5000)}" for _ in range(200)]
        for _ in range(rng.randint(1, 9)):
            texts[len(texts) * 3 + 1] = " ".join(words)
            words = [f"n{rng.randrange(5000)}" if rng.random() < 0.012 else w for w in words]
    texts |= {500: "short text", 501: "Short text", 502: "", 503: None, 504: "", 505: "a b c d e", 506: "a b c d f"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, class_id int")
    found = {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()}
    assert found == brute_force_classes(texts)
    kept = nd.remove_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, c in found.items() if i == c}
    assert nd.duplicate_classes(docs.limit(0)).count() == 0


def test_links_inside_a_family_of_unlinked_texts(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK_TEXTS", 16)
    frame, texts = [f"t{k}" for k in range(264)], {}
    for i in range(120):  # 76% alike; every fourth text has a partner that is 81% like it
        own = [f"o{i}x{k}" for k in range(36)]
        texts[i] = " ".join(frame[:132] + own + frame[132:])
        if i % 4 == 0:
            texts[1000 + i] = " ".join(frame[:132] + own[:10] + [f"p{i}x{k}" for k in range(26)] + frame[132:])
    wanted = brute_force_classes(texts)
    assert len(set(wanted.values())) == 120
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in nd.duplicate_classes(docs).collect()} == wanted


def test_bitmap_keeps_all_wanted_rows_and_drops_most_others(spark):
    docs = spark.range(-3000, 3000).withColumnRenamed("id", "doc_id")
    wanted = docs.where("doc_id % 7 = 0")
    kept = {r.doc_id for r in nd.likely_in(docs, wanted).collect()}
    assert {i for i in range(-3000, 3000) if i % 7 == 0} <= kept and len(kept) < 1200
    assert nd.likely_in(docs, wanted.limit(0)).count() == 0
    rest = nd.without(docs.union(docs.limit(1)).union(docs.selectExpr("null").limit(2)), wanted)
    assert rest.count() == 1 + 2 + docs.where("doc_id % 7 != 0").count() - (docs.first()[0] % 7 == 0)


def test_rows_that_share_an_id_are_told_apart(spark):
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, "c"), (3, "c"), (4, "C!"), (5, None), (5, None), (6, ""), (None, "a"), (7, "d"), (7, "d e")]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id long, text string, digest int")
    kept = nd.remove_near_duplicates(docs)
    found = [(r.doc_id, r.text) for r in kept.collect()]
    assert kept.columns == docs.columns
    assert sorted(found, key=str) == sorted(
        [(1, "a"), (2, "b"), (3, "c"), (5, None), (5, None), (6, ""), (None, "a"), (7, "d"), (7, "d e")], key=str)
