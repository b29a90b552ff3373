"""Quality counts against plain definitions, and limits that follow the group."""

import random
import re

from recordqa.llm import quality


def test_counts_equal_definitions():
    rng = random.Random(5)
    for _ in range(300):
        text = "".join(rng.choice(["a", "é", "b#", " ", " ", "\n", "\x0b", "\x85", "|"]) for _ in range(rng.randint(0, 60)))
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert quality.measure(text.encode())[:5] == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_limits_follow_language_and_source(spark):
    def text(i, sign):
        return " ".join(f"w{i}x{k}{sign}" for k in range(60))
    # invented texts: signs are ordinary in source "code" and rare in source "news"
    rows = [(i, text(i, "#"), "en", "code") for i in range(40)] + [(100 + i, text(i, ""), "en", "news") for i in range(40)]
    rows += [(200, text(1, "#"), "en", "news"), (201, None, None, None), (202, "short", "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id: r.kept for r in quality.judge_quality(docs).collect()}
    assert {i for i, k in kept.items() if not k} == {200, 201, 202}
    assert len(kept) == len(rows)
    assert quality.judge_quality(docs.limit(0)).count() == 0
