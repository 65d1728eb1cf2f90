"""Benchmark hits against a word-by-word search, and removal of what was found."""

import hashlib
import random
import re

import pytest

from tenantscope.llm import decontamination as deco

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    said, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i:i + 10]
            for j in range(len(said) - len(window) + 1):
                if said[j:j + len(window)] == window:
                    hit.update(range(j, j + len(window)))
                    found.add(str(item))
    return len(said), len(hit), sorted(found)


@pytest.fixture(scope="module")
def made():
    """Texts made up for the test: random words with benchmark passages put in."""
    rng = random.Random(5)
    vocabulary = [f"w{k}" for k in range(60)] + ["é ß", "日本", "X9"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(k, text(n)) for k, n in enumerate([25, 12, 10, 9, 3, 1, 40])]
    items += [(7, None), (8, ""), (9, "?!"), (2, items[2][1]), (11, items[0][1])]
    items[5] = (5, "unique1")
    docs = []
    for k in range(120):
        body = text(rng.choice([0, 3, 30, 200]))
        if k % 2:
            item = (rng.choice(items[:7])[1]).split(" ")
            cut = item[rng.randrange(3):] if len(item) > 12 else item
            body = f"{body}, {'-'.join(cut).upper()}! {text(20)}"
        docs.append((k, body))
    docs += [(1000, None), (1001, ""), (1002, "\n \t"), (1003, "zz " * 40_000 + items[1][1])]
    return docs, items


@pytest.mark.parametrize("limit", [2_000_000, 30])
def test_hits_match_a_word_by_word_search(spark, made, limit):
    docs, items = made
    found = deco.find_passages(
        spark, spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, id string, items int"),
        spark.createDataFrame(items, "item_id long, text string"), max_windows=limit)
    got = {r[0]: tuple(r[1:]) for r in found.select("doc_id", "n_words", deco.hit_words("spans"), "items").collect()}
    assert got == {d: brute(t, items) for d, t in docs}


def test_overlapping_passages_go_whatever_the_blocks(spark):
    """Two items share words; each must be found in the text as it was before the other was cut out."""
    word = lambda a, b: " ".join(f"w{k}" for k in range(a, b))
    items = spark.createDataFrame([(1, word(0, 12)), (2, word(8, 20))], "item_id long, text string").coalesce(1)
    docs = spark.createDataFrame([(1, f"start {word(0, 20)} end", None), (2, None, "x"), (3, "", "y")],
                                 "doc_id long, text string, spans string")
    for limit in (2_000_000, 12):
        cut = deco.remove_passages(spark, docs, items, max_windows=limit)
        assert cut.schema == docs.schema
        assert sorted(map(tuple, cut.collect())) == [(1, "start \n end", None), (2, None, "x"), (3, "", "y")]


@pytest.mark.parametrize("limit", [2_000_000, 30])
def test_removed_passages_are_gone_and_clean_texts_stay(spark, made, limit):
    docs, items = made
    table = spark.createDataFrame(docs, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    cut = {r[0]: r[1] for r in deco.remove_passages(spark, table, bench, max_windows=limit).collect()}
    assert len(cut) == len(docs)
    for d, text in docs:
        n, hit, _ = brute(text, items)
        assert cut[d] == text if not hit else len(words(cut[d])) == n - hit


def test_empty_tables(spark, made):
    none = spark.createDataFrame([], "doc_id long, text string")
    no_items = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame(made[0], "doc_id long, text string")
    assert deco.find_passages(spark, none, no_items).count() == 0
    assert deco.find_passages(spark, docs, no_items).where("size(spans) > 0").count() == 0


def test_report_columns(spark, tmp_path):
    spark.createDataFrame([(1, "One two three.")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, "two THREE")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    row = deco.contamination_report(spark, str(tmp_path)).first()
    assert row[:6] == (1, 3, 2, 1, hashlib.sha256(b"7").hexdigest(), True)
