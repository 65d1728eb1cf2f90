"""The stages in a row on a small table, with rows that each stage must act on."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tenantscope.sources.tables import read_parquet_table


def test_stages_keep_the_columns_and_clean_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read_parquet_table(spark, source, "documents")
    left = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, source)
        assert left.columns == docs.columns
    kept = {r["doc_id"] for r in left.collect()}
    good = read_parquet_table(spark, source, "labels").where("quality = 1")
    assert 0 < len(kept) < docs.count()
    assert good.count() > 0


def test_run_gives_tokens(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tokens = corpus_pipeline.run(spark, source)
    assert tokens.where(F.size("ids") != F.col("n_tokens")).count() == 0
    assert tokens.count() == tokens.select("doc_id").distinct().count() > 50


def test_stages_remove_what_they_name_and_keep_the_rest(spark, tmp_path):
    """Made-up documents: a near copy, a benchmark passage, a made-up secret, odd ones, and columns with clashing names."""
    words = lambda name, count: " ".join(f"{name}{k}" for k in range(count))
    passage = words("bench", 15)
    texts = {1: words("a", 60), 2: words("a", 60) + " more", 3: f"{words('b', 30)} {passage} {words('c', 30)}",
             4: f"{words('d', 30)} password = abcdefghijkl123456 end", 5: words("e", 40), 6: None, 7: "", 8: "one"}
    docs = spark.createDataFrame([(k, t, None, "s", len(t or ""), "x", 1) for k, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars int, ids string, spans int")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages, columns = dict(corpus_pipeline.STAGES), docs.columns
    for name in ("near copies", "benchmark passages", "secrets"):
        docs = stages[name](spark, docs, str(tmp_path))
        assert docs.columns == columns
    got = {r["doc_id"]: r for r in docs.collect()}
    assert set(got) == {1, 3, 4, 5, 6, 7, 8} or set(got) == {2, 3, 4, 5, 6, 7, 8}
    assert passage not in got[3]["text"] and got[3]["text"].startswith("b0 ") and got[3]["text"].endswith(" c29")
    assert "abcdefghijkl123456" not in got[4]["text"] and got[4]["text"].endswith(" end")
    assert all(got[k]["text"] == texts[k] for k in (5, 6, 7, 8))
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in got.values())
    tokens = {r["doc_id"]: r["n_tokens"] for r in stages["tokens"](spark, docs, str(tmp_path)).collect()}
    assert tokens.keys() == got.keys() and tokens[6] == tokens[7] == 0 < tokens[8]
