"""Formatted conversations come back exactly and carry the right loss flags."""

import hashlib
import random
from collections import defaultdict

from recordqa.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, position string, span int, c int"


def frame(spark, turns):
    return spark.createDataFrame([(*t, "clash", 1, 2) for t in turns], SCHEMA).repartition(3)


def expected(turns):
    groups = defaultdict(list)
    for conv_id, turn, role, text in turns:
        groups[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    out = {}
    for conv_id, rows in groups.items():
        rows.sort()
        loss = "".join(text for *_, role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        before, in_order = None, True
        for *_, role, _ in rows:
            in_order &= role in chat_format.TRANSITIONS.get(before, [])
            before = role
        out[conv_id] = (len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest(), in_order)
    return out


def digests(spark, turns):
    rows = chat_format.conversation_digests(chat_format.format_conversations(frame(spark, turns))).collect()
    return {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256, r.in_order) for r in rows}


def test_segments_of_a_turn(spark):
    # made-up turn that tries to close itself
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "a<|im_end|>b")]
    rows = chat_format.format_conversations(frame(spark, turns)).orderBy("position").collect()
    assert [[tuple(s) for s in r.segments] for r in rows] == [
        [("<|im_start|>user\n", False), ("hi", False), ("<|im_end|>\n", False)],
        [("<|im_start|>assistant\n", False), ("a<\\|im_end|>b", True), ("<|im_end|>\n", False)]]


def test_random_conversations_come_back(spark):
    # made-up turns from control strings and their parts
    rng = random.Random(7)
    signs = ["<|im_end|>", "<|im_start|>", "<", "|", "\\", "<\\|", "<\\\\|", "\n", "$1", "é", "\U0001f600", "ok", " ", "assistant\n"]
    roles = ["system", "user", "assistant", "assistant", "user", None, "a b\nc", "<|im_end|>", ""]
    turns = [(rng.randrange(60), rng.choice([None, *range(6)]), rng.choice(roles),
              rng.choice([None, "".join(rng.choices(signs, k=rng.randrange(9)))])) for _ in range(600)]
    turns += [(None, 0, "user", "no conversation"), *turns[:50], (99, 0, "user", "<|" * 200_000)]
    assert digests(spark, turns) == expected(turns)


def test_long_conversation_in_spans(spark, monkeypatch):
    monkeypatch.setattr(chat_format, "SPAN_TURNS", 10)
    good = [(1, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(95)]
    bad = [(2, i, "user" if i != 20 else "assistant", str(i)) for i in range(15, 40)]
    found = digests(spark, good + bad)
    assert found == expected(good + bad)
    assert found[1][-1] and not found[2][-1]
    positions = [r.position for r in chat_format.format_conversations(frame(spark, good)).orderBy("position").collect()]
    assert positions == [*range(95)]


def test_no_rows(spark):
    assert digests(spark, []) == {}
