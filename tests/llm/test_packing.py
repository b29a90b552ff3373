"""Packing: exact ids, whole documents back from their pieces, full sequences."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from recordqa.llm import packing


def tokenizer():
    return Tokenizer.from_file(packing.vocabulary_path())


def test_word_ids_equal_whole_text_ids():
    encode, whole, rng = packing.WordEncoder(packing.vocabulary_path()), tokenizer(), random.Random(2)
    signs = ["a", "the", "É", "ß", "ç", "ÀB", "Σ", "İ", "'s", "'", "7", "!!", ".", "-", "(", " ", "\n", "\t", " ",
             "é", "漢", "😀", "<|endoftext|>", "\x1c", "ing", "_"]
    for _ in range(2000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_places_every_piece_once():
    rng = np.random.default_rng(4)
    for top in (3, 20, 60):
        for _ in range(40):
            counts = np.append(0, rng.integers(0, 4, 60) * (rng.random(60) < 0.5))
            counts[top + 1:] = 0
            plan, used = packing.plan_sequences(counts), {}
            for run in plan.itertuples():
                after = plan[(plan.length == run.length) & (plan["first"] > run.first)]["first"]
                for rank in range(run.first, after.min() if len(after) else counts[run.length]):
                    since = rank - run.first
                    used.setdefault(run.sequence + since // run.each, []).append(
                        (run.offset + since % run.each * run.length, run.length))
            assert sum(map(len, used.values())) == counts.sum()
            for pieces in used.values():
                end = 0
                for offset, length in sorted(pieces):
                    assert offset == end
                    end += length
                assert end <= 60
            total = int((counts * np.arange(61)).sum())
            assert len(used) <= 1 + total / 60 * 1.4


def test_documents_come_back_from_their_pieces(spark):
    long_text = "Word salad, again! " * 3000
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, long_text, "x"), (3, long_text, "x"), (4, "a b", "x")],
                                 "doc_id long, text string, rank string")
    rows = packing.pack_documents(docs, packing.vocabulary_path()).collect()
    ids = [*tokenizer().encode(long_text, add_special_tokens=False).ids, packing.END_ID]
    parts = [ids[i:i + 4096] for i in range(0, len(ids), 4096)]
    found = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 3)
    assert found == sorted([(i, 4096 * i, len(p), zlib.crc32(np.array(p, "<u4").tobytes())) for i, p in enumerate(parts)] * 2)
    places = sorted((r.sequence_id, r.offset, r.length) for r in rows)
    for (s, o, n), (s2, o2, _) in zip(places, places[1:]):
        assert (s2, o2) == (s, o + n) or (s2 > s and o2 == 0)
    assert packing.pack_documents(docs.limit(0), packing.vocabulary_path()).count() == 0
