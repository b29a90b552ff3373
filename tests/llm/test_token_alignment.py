"""Token alignment equals a plain count over whole texts."""

import hashlib
import json
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from recordqa.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]

ODD_TEXTS = [None, "", " ", "a", "a ", " a", "a  b", "a\n b\n\nc", "x▁y", "it's 12 km/h", "café 漢字 \U0001f600",
             "<|endoftext|> </s> <unk>", "\x00 nul", "tab\t end\t", "   ", " x 　y", "\r\n", "long" * 3000, "same text", "same text",
             "the cat and the dog and the cat " * 40]


def plain_alignment(texts):
    """The definition, over whole texts: groups between common byte ends, links, corpus-wide counts."""
    a_tokenizer = Tokenizer.from_file(os.path.join(FOLDER, token_alignment.BYTE_VOCABULARY))
    a_tokenizer.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, token_alignment.PIECE_VOCABULARY))
    letters = token_alignment.byte_letters()
    names = {i: t for t, i in json.loads(a_tokenizer.to_str())["model"]["vocab"].items()}

    def piece_bytes(i):
        return bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) \
            else pieces.id_to_piece(i).replace("▁", " ").encode()

    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in names[i])) for i in a_tokenizer.encode(" " + text, add_special_tokens=False).ids] if text else []
        b = [(i, piece_bytes(i)) for i in pieces.encode(text)] if text else []
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            rows.append(None)
            continue
        ends = [set(), set()]
        for side, tokens in enumerate((a, b)):
            at = 0
            for _, x in tokens:
                at += len(x)
                ends[side].add(at)
        cuts, groups, links = ends[0] & ends[1], [], []
        parts = []
        for tokens in (a, b):
            at, cut = 0, [[]]
            for i, x in tokens:
                at += len(x)
                cut[-1].append(i)
                if at in cuts:
                    cut.append([])
            parts.append(cut[:-1])
        for x, y in zip(*parts):
            groups.append(",".join(map(str, x)) + "|" + ",".join(map(str, y)))
            links.append((x[-1], y[-1]))
        counts.update(links)
        rows.append((len(a), len(b), groups, links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (r[0], r[1], len(r[2]), len(r[3]), sum(counts[x] == best[x[1]] for x in r[3]), sum(counts[x] for x in r[3]),
             hashlib.sha256(";".join(r[2]).encode()).hexdigest()) for r in rows], counts


def check(spark, texts):
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, block string, number int").repartition(3)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.aligned_scores(docs, FOLDER).collect()}
    expected, _ = plain_alignment(texts)
    assert found == dict(enumerate(expected))


def test_odd_texts(spark):
    check(spark, ODD_TEXTS)


def test_given_documents(spark, small):
    check(spark, [r.text for r in spark.read.parquet(os.path.join(small, "documents.parquet")).collect()])


def test_random_texts_are_split_at_safe_places(spark):
    rng = random.Random(5)
    signs = ["a", "the", "É", "'s", "'", "7", "!!", ".", "(", " ", "  ", "\n", "\t", " ", "漢", "\U0001f600", "\x1c", "ing", "_", "▁", " "]
    check(spark, ["".join(rng.choice(signs) for _ in range(rng.randint(0, 12))) for _ in range(1500)])


def test_blocks_and_bitmap_forms_change_nothing(spark, monkeypatch):
    texts = ["one two two", "two", "one one one one one"] * 700
    aligner = token_alignment.Aligner(FOLDER)
    _, postings = token_alignment.align_block(aligner, texts)
    assert {x[:1] for x in postings["bits"]} == {b"L", b"B"}
    totals = {(r.a, r.b): (r.documents, r.links) for r in
              token_alignment.pair_totals(spark.createDataFrame(postings)).collect()}
    _, counts = plain_alignment(texts)
    assert {k: v[1] for k, v in totals.items()} == counts
    assert sorted(v[0] for v in totals.values()) == [1400, 1400]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_scores(docs, FOLDER).collect() == []
