"""Benchmark decontamination against a brute-force search for windows."""

import random

from recordqa.llm import decontaminate as dc


def brute_force(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        n = min(window, len(text))
        wanted = {tuple(text[i:i + n]) for i in range(len(text) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in wanted:
                hit.update(range(i, i + n))
                found.add(item)
    return hit, found


def test_matches_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        draw = lambda n: [bytes([rng.choice(b"abc")]) for _ in range(n)]
        items = [(str(k), draw(rng.randint(0, 12))) for k in range(rng.randint(0, 5))]
        words, window = draw(rng.randint(0, 40)), rng.choice([2, 4, 6])
        spans, found = dc.ItemAutomaton(items, window).match(words)
        assert ({i for b, e in spans for i in range(b, e)}, found) == brute_force(words, items, window)


def test_odd_rows_and_removal(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    # invented rows: a null text, an empty one, a passage in other case and signs, a whole copy
    docs = spark.createDataFrame(
        [(1, None, "x"), (2, "", "x"), (3, "Start: " + "word " * 20 + passage.upper().replace(" ", "-") + "! End.", "x"),
         (4, passage, "x"), (4, passage, "x"), (5, "Clean,  text.", "x")], "doc_id long, text string, spans string")
    items = spark.createDataFrame([("7", passage), ("8", None), ("9", ""), ("9", " clean text ")],
                                  "item_id string, text string")
    rows = {r.doc_id: r for r in dc.find_contamination(docs, items).collect()}
    assert [rows[i].n_hit for i in range(1, 6)] == [0, 0, 11, 11, 2]
    assert rows[3]["items"] == ["7"] and rows[3].spans == [21, 32] and rows[5]["items"] == ["9"]
    kept = {r.doc_id: r for r in dc.remove_contamination(docs, items).collect()}
    assert set(kept) == {1, 2, 3} and kept[1].text is None and kept[3].spans == "x"
    assert kept[3].text == "Start: " + "word " * 20 + "! End."
    assert dc.find_contamination(docs.limit(0), items.limit(0)).count() == 0


def test_items_over_the_size_of_one_automaton(spark, monkeypatch):
    rng = random.Random(8)
    draw = lambda n: " ".join(rng.choice("abcd") for _ in range(n))
    docs = spark.createDataFrame([(i // 2, draw(rng.randint(0, 60))) for i in range(60)] + [(None, None)], "doc_id long, text string")
    items = spark.createDataFrame([(str(k % 25), draw(rng.randint(3, 12))) for k in range(30)], "item_id string, text string")
    results = lambda: [sorted(map(repr, f(docs, items, 5).collect())) for f in (dc.find_contamination, dc.remove_contamination)]
    whole = results()
    monkeypatch.setattr(dc, "MAX_ITEM_BYTES", 200)
    assert len(list(dc.item_parts(items))) > 2 and results() == whole
