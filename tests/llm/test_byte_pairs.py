"""Encoding and decoding against the tokenizers library, and pieces against its pattern."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from tenantscope.llm import byte_pairs, pretokens, text_arrays
from tenantscope.sources.tables import read_parquet_table

PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def odd_texts():
    """Made-up texts of quotes, blanks, digits, accents, emoji and special tokens in random order."""
    rng = random.Random(2)
    parts = ["'", "s", "re", "ve", "'ll", " ", "  ", "\n", "\t", " ", "\x85", "a", "Zé", "12", "²", "!", "--", "日本", "😀",
             "é", "t", "d", "<|endoftext|>", "<|endof", "text|>", " ", "\r\n", "the ", "ing", "\x00", "ſ"]
    return ["", "'s", "don't we'll", "a" * 3000, " " * 500, "ab" * 900] + [
        "".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 8, 40]))) for _ in range(4000)]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(byte_pairs.vocabulary_path())


def test_pieces_match_the_pattern():
    texts = [t for t in odd_texts() if "<|endoftext|>" not in t]
    for row, data, offsets in text_arrays.chunks(pa.array(texts)):
        starts = pretokens.piece_starts(data, offsets, [b"<|endoftext|>"])
        bounds = np.searchsorted(starts, offsets)
        for k in range(len(offsets) - 1):
            text, want, at = texts[row + k], [], 0
            for piece in PATTERN.findall(text):
                want.append(at)
                at += len(piece.encode())
            assert (starts[bounds[k]:bounds[k + 1]] - offsets[k]).tolist() == want, repr(text)


def test_ids_and_texts_match_the_library(spark, library):
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, ids string")
    got = byte_pairs.decode_tokens(spark, byte_pairs.encode_texts(spark, docs)).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row["doc_id"]] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert list(row["ids"]) == want, repr(text)
        assert row["decoded"] == library.decode(want, skip_special_tokens=False) == text


def test_every_character_before_an_apostrophe(library):
    """Which characters are letters decides whether an ending such as 's stands apart."""
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        _, pieces = byte_pairs.loaded_vocabulary(file.read())
    texts = [f"{chr(k)}'s" for k in [*range(1, 0xD800), *range(0xE000, 0x32400), *range(0xE0000, 0xE0200), 0x10FFFD]]
    want = [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]
    for row, data, offsets in text_arrays.chunks(pa.array(texts)):
        ids, ends = pieces.encode(data, offsets)
        for k, (a, b) in enumerate(zip(ends, ends[1:])):
            assert ids[a:b].tolist() == want[row + k], repr(texts[row + k])


def test_caches_stop_growing(monkeypatch):
    """New pieces, made up at random, replace older ones."""
    monkeypatch.setattr(pretokens, "CACHE_BYTES", 100_000)
    monkeypatch.setattr(byte_pairs, "MAX_PAIRS", 500)
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    pieces, rng, sizes = pretokens.PieceCache(pairs.encode_pieces, pairs.special), random.Random(1), []
    for _ in range(12):
        text = " ".join("".join(rng.choices("abcdefghijklmnop", k=9)) for _ in range(2000)).encode()
        pieces.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
        sizes.append(len(pieces._new) + len(pieces._old))
    assert max(sizes) < 1000 and len(pairs._fits) <= 500


def test_documents_match_the_library(spark, library):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r["doc_id"]: r for r in byte_pairs.token_digests(spark, source).collect()}
    for doc in read_parquet_table(spark, source, "documents").collect():
        ids = library.encode(doc["text"] or "", add_special_tokens=False).ids
        row = got[doc["doc_id"]]
        assert row["n_tokens"] == len(ids)
        assert row["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row["decoded_sha256"] == hashlib.sha256((doc["text"] or "").encode()).hexdigest()


def test_invalid_bytes_and_unknown_ids(spark, library):
    rows = [([162, 255, 9], ), ([2**30, -5, 50256], ), ([], ), (None, )]
    got = byte_pairs.decode_tokens(spark, spark.createDataFrame(rows, "ids array<int>")).collect()
    assert [r["decoded"] for r in got] == [library.decode([162, 255, 9], skip_special_tokens=False), "<|endoftext|>", "", ""]


def test_merged_tokens_never_stay_apart():
    with open(byte_pairs.vocabulary_path(), encoding="utf-8") as file:
        pairs = byte_pairs.BytePairs(file.read())
    assert not any(pairs.fits(*pair) for pair in list(pairs._made)[::50])
