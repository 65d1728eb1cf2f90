"""Round trips of the range coder, and token files against the tokenizers library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenantscope.llm import range_coder, token_files
from tenantscope.llm.byte_pairs import vocabulary_path


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 5), st.integers(0, (1 << 17) - 1)), max_size=200), max_size=6))
def test_blocks_come_back(blocks):
    coded = range_coder.encode_blocks([np.array(x, np.int64) for x in blocks])
    assert [x.tolist() for x in range_coder.decode_blocks(coded, [len(x) for x in blocks])] == blocks


def test_repetition_costs_little():
    ids = np.tile(np.arange(40), 200)
    assert len(range_coder.encode_blocks([ids])[0]) * 8 < 0.5 * len(ids)
    with pytest.raises(ValueError):
        range_coder.encode_blocks([np.array([1 << 17])])


def test_frequent_ids_cost_less():
    """A few hundred ids in random order take fewer bits than general compression needs."""
    rng = np.random.default_rng(5)
    ids = rng.choice(rng.integers(0, 50_000, 300), 60_000)
    blocks = np.split(ids, range(2000, len(ids), 2000))
    coded = range_coder.encode_blocks(blocks)
    assert sum(map(len, coded)) < sum(len(zlib.compress(x.astype("<u2").tobytes(), 9)) for x in blocks)
    assert np.array_equal(np.concatenate(range_coder.decode_blocks(coded, [len(x) for x in blocks])), ids)


def test_documents_match_the_library(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SEGMENT_IDS", 3000)
    texts = [None, "", "<|endoftext|> x", "the end!!" * 9000, "é 日本 😀"] + [f"document {k} " * (k % 50) for k in range(300)]
    docs = [((k * 37) % 1000 - 20, text, 0) for k, text in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, start int").write.parquet(f"{tmp_path}/documents.parquet")
    library, start, want = Tokenizer.from_file(vocabulary_path()), 0, {}
    for doc, text, _ in sorted(docs):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        want[doc] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert {r[0]: tuple(r[1:]) for r in token_files.stored_tokens(spark, str(tmp_path)).collect()} == want


def test_damage_is_reported(spark, tmp_path):
    token_files.write_token_files(spark, spark.createDataFrame([(1, "some words here")], "doc_id long, text string"), f"{tmp_path}/a")
    row = spark.read.parquet(f"{tmp_path}/a").first().asDict()
    row["checks"] = [row["checks"][0] ^ 1]
    with pytest.raises(ValueError, match="damaged"):
        list(token_files._documents([row]))


def test_empty_table(spark, tmp_path):
    token_files.write_token_files(spark, spark.createDataFrame([], "doc_id long, text string"), f"{tmp_path}/none")
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
