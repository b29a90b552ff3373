"""Flat token files: lengths across small blocks, ids of whole texts, and odd rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from recordqa.llm import token_files
from recordqa.sources.tables import read_table

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_files.VOCABULARY)


@pytest.mark.parametrize("whole_bytes", [1 << 28, 40])
def test_lengths_across_blocks(spark, tmp_path, whole_bytes):
    rng, expected = random.Random(1), {}
    for name in range(4):
        lengths = [rng.choice([0, 1, 5, 70]) for _ in range(rng.randint(0, 12))]
        tokens = [t for n in lengths for t in [*rng.choices(range(3, 99), k=n), 2]] + [5] * (3 * (name % 2))
        np.array(tokens, "<u2").tofile(tmp_path / f"{name}.bin")
        expected[str(name)] = [(n, True) for n in lengths] + [(3, False)] * (name % 2)
    blocks = token_files.read_blocks(spark, str(tmp_path), block_tokens=16, whole_bytes=whole_bytes)
    rows = token_files.document_lengths(blocks, 2, block_tokens=16).orderBy("file", "document").collect()
    found = {name: [(r.n_tokens, r.complete) for r in rows if r.file.endswith(f"/{name}.bin")] for name in expected}
    assert found == expected


def test_ids_equal_those_of_whole_texts():
    encode, whole, rng = token_files.PieceEncoder(PATH), sentencepiece.SentencePieceProcessor(model_file=PATH), random.Random(3)
    signs = ["a", "the", "É", "ing", "7", "!!", ".", " ", " ", "  ", "\n", "\t", "漢", "😀", "</s>", "\u2581", "\u00a0", "\0", "\r\n"]
    for _ in range(5000):
        text = "".join(rng.choice(signs) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u2").tolist() == whole.encode(text), repr(text)


def whole_text_counts(docs):
    encode = sentencepiece.SentencePieceProcessor(model_file=PATH).encode
    return Counter((r.doc_id, len(encode(r.text or ""))) for r in docs.select("doc_id", "text").collect())


def test_counts_of_a_table_and_of_odd_rows(spark):
    docs = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "documents")
    odd = spark.createDataFrame(
        [(1, None, 5), (2, "", 5), (3, "two  words\n", 5), (3, "two  words\n", 5), (None, "no id", 5), (4, "long text " * 300_000, 5)],
        "doc_id long, text string, document int")
    for table in (docs, odd, odd.limit(0)):
        found = token_files.count_tokens(table, PATH)
        assert Counter((r.doc_id, r.n_tokens) for r in found.collect()) == whole_text_counts(table)
