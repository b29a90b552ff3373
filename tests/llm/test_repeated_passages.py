"""Repeated passages against a direct search over all windows, and odd rows."""

import random

from recordqa.llm import repeated_passages as rp


def brute_force(texts, window):
    seen, found = set(), {}
    for i in sorted(texts):
        words = (texts[i] or "").split()
        gone = set()
        for k in range(len(words) - window + 1):
            key = tuple(words[k:k + window])
            if key in seen:
                gone.update(range(k, k + window))
            seen.add(key)
        found[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return found


def test_equals_direct_search(spark, monkeypatch):
    monkeypatch.setattr(rp, "BLOCK_BYTES", 4000)
    rng = random.Random(9)
    passages = [[f"p{k}w{rng.randrange(40)}" for _ in range(rng.randint(18, 60))] for k in range(6)]
    texts = {}
    for i in range(60):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.5 else [f"w{rng.randrange(9)}" for _ in range(rng.randint(1, 30))]
        texts[i * 7 % 61] = " ".join(words)
    texts |= {100: None, 101: "", 102: "same " * 300}
    docs = spark.createDataFrame([(i, t, b"x") for i, t in texts.items()], "doc_id long, text string, kept binary")
    for window in (20, 14):
        rows = rp.remove_repeated_passages(docs, window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in rows} == brute_force(texts, window)
    assert rp.remove_repeated_passages(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (None, "a b"), (1, "c")], "doc_id long, text string")
    assert sorted(str(r.doc_id) for r in rp.remove_repeated_passages(odd).collect()) == ["1", "None", "None"]
