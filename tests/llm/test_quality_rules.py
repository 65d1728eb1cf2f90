"""Counts against a plain Python count, and a verdict that does not depend on the order of the rules."""

import os
import random
import re

from pyspark.sql import functions as F

from tenantscope.llm import quality_rules
from tenantscope.sources.tables import read_parquet_table


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    repeated = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_counts_match_python(spark, tmp_path):
    rng = random.Random(3)
    texts = [None, "", " \n\n", "a", "a b c d e f g h", "same line\n" * 9, "x " * 30_000, "é ß 日本 😀 | # $\r\nü\x0bv\x85w z",
             "a b c d e f g h i a b c d e f g h"]
    texts += [" ".join(rng.choice("abc") + rng.choice(["", "\n", "é"]) for _ in range(n)) for n in range(7, 80, 3)]
    docs = list(enumerate(texts))
    spark.createDataFrame([(d, t, 0) for d, t in docs], "doc_id long, text string, n_words int").write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: tuple(r[1:7]) for r in quality_rules.document_rules(spark, str(tmp_path)).collect()}
    assert got == {d: expected(t) for d, t in docs}


def test_good_documents_are_kept(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    judged = quality_rules.document_rules(spark, source).join(read_parquet_table(spark, source, "labels"), "doc_id")
    wrong = judged.where("quality = 1 AND NOT kept AND NOT base_failed").count()
    assert wrong == 0


def test_any_order_keeps_the_same_texts(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    counted = quality_rules.text_counts(read_parquet_table(spark, source, "documents"))
    names = list(quality_rules.RULES)
    kept = lambda order: counted.where(quality_rules.cascade(quality_rules.RULES, order).isNull()).agg(
        F.sort_array(F.collect_list("doc_id"))).first()[0]
    assert kept(names) == kept(names[::-1])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, row int")
    assert quality_rules.judged_texts(spark, none).count() == 0
