"""Counts after edits against encoding the edited texts whole."""

import json
import random

import numpy as np
from tokenizers import Tokenizer

from tenantscope.llm import byte_pairs, pretokens, token_counts

PARTS = ["word ", "'", "re", "s", "  ", "\n", "é", "日本", "12", "😀", "ing ", "t'", " ", "<|endoftext|>", "--"]


def test_counts_stay_exact(spark):
    """Texts and edits are made up for the test."""
    rng = random.Random(9)
    piece = lambda n: "".join(rng.choices(PARTS, k=n))
    docs = [(0, None, [(0, 0, "a")]), (1, "", None), (2, "abc", [(1, 9, None)]), (3, " " * 300, [(150, 151, "x")]),
            (4, "a" * 400, [(5, 5, " "), (200, 201, "")])]
    for k in range(5, 500):
        text = piece(rng.choice([1, 5, 40, 200]))
        places = sorted(rng.randrange(len(text) + 1) for _ in range(2 * rng.randrange(4)))
        docs.append((k, text, [(a, b, piece(rng.randrange(4))) for a, b in zip(places[::2], places[1::2])]))
    table = spark.createDataFrame(docs, "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>")
    trees = token_counts.build_counts(spark, table, leaf_bytes=12)
    got = token_counts.edit_texts(spark, table, trees).collect()
    assert len(got) == len(docs)
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    pieces = token_counts.PieceCache(pairs.encode_pieces, {})
    count = lambda text: len(pieces.encode(np.frombuffer(text.encode(), "u1"), np.array([0, len(text.encode())]))[0])
    for row in got:
        _, text, edits = docs[row["doc_id"]]
        old, new = text or "", text or ""
        for a, b, said in reversed(edits or []):
            new = new[:a] + (said or "") + new[b:]
        assert row["text"] == new
        assert (row["tokens_before"], row["n_tokens"]) == (count(old), count(new)), (old, edits)


def test_a_small_edit_encodes_little(spark):
    docs = [(1, "some words here " * 5000, [(40_000, 40_001, "x")])]
    table = spark.createDataFrame(docs, "doc_id long, text string, edits array<struct<start: int, end: int, replacement: string>>")
    row = token_counts.edit_texts(spark, table, token_counts.build_counts(spark, table)).first()
    assert row["encoded_bytes"] < 1000
    assert token_counts.build_counts(spark, table.limit(0)).count() == 0


def test_counting_needs_no_ids():
    """Pieces are counted without putting the ids of whole texts together."""
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        pieces = token_counts.PieceCache(byte_pairs.BytePairs(file.read()).encode_pieces, {})
    text = "".join(PARTS * 20).encode()
    data, ends = np.frombuffer(text, "u1"), np.array([0, len(text)])
    starts = token_counts.piece_starts(data, ends)
    ids, _ = pieces.encode(data, ends)
    assert pieces.counts(data, starts).sum() == pieces.total(text, [*starts.tolist(), len(text)]) == len(ids)


def test_new_words_are_encoded_together(monkeypatch):
    """Many different words, made up at random, reach the library in few texts, and hardly any reaches it again."""
    calls = []

    class Library:
        def __init__(self, definition):
            self.inner = Tokenizer.from_str(definition)

        def __getattr__(self, name):
            return getattr(self.inner, name)

        def encode_batch_fast(self, texts, **options):
            calls.append(len(texts))
            return self.inner.encode_batch_fast(texts, **options)

    monkeypatch.setattr(pretokens, "Tokenizer", type("Counted", (), {"from_str": Library}))
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        pieces = token_counts._plain_pieces.__wrapped__(file.read())
    rng = random.Random(4)
    text = "".join(" " + "".join(rng.choices("abcdefghij", k=8)) for _ in range(5000)) + "\n\n<|endoftext|> é"
    data, ends = np.frombuffer(text.encode(), "u1"), np.array([0, len(text.encode())])
    first, second = (token_counts.count_leaves(data, ends, pieces)[0].tokens for _ in range(2))
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        definition = json.loads(file.read())
    plain = Tokenizer.from_str(json.dumps(definition | {"added_tokens": []}))
    assert first == second == len(plain.encode(text).ids)
    assert sum(calls) < 100
