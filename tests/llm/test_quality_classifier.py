"""The trees against held-out labels, and the statistics on odd texts."""

import os
import zlib

import numpy as np

from tenantscope.llm import boosted_trees, quality_classifier
from tenantscope.sources.tables import read_parquet_table


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.random((4000, 5))
    labels = ((rows[:, 0] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    forest = boosted_trees.fit(rows[:3000], labels[:3000])
    assert ((forest.scores(rows[3000:]) > 0.5) == labels[3000:]).mean() > 0.97


def test_held_out_accuracy(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    rated = quality_classifier.document_quality(spark, source)
    assert rated.count() == read_parquet_table(spark, source, "documents").count()
    rows = rated.where("held_out").join(read_parquet_table(spark, source, "labels"), "doc_id").collect()
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0 for r in rows)
    right = sum(r["predicted"] == r["quality"] for r in rows) / len(rows)
    poor = [r for r in rows if r["quality"] == 0]
    print(right, len(rows), sum(r["predicted"] == 0 for r in poor) / len(poor))
    assert right > 0.9


def test_odd_rows_and_tables(spark):
    """Made-up rows: nulls, no words, repeated ids, columns named like the operator's own."""
    docs = spark.createDataFrame([(1, None, 1), (2, "", 2), (2, "", 2), (3, "a " * 50_000, 3), (4, "\n\n", 4)],
                                 "doc_id long, text string, score int")
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    labels = spark.createDataFrame([(1, 0), (2, None), (3, 1), (None, 1)], "doc_id long, quality int")
    assert {r["score"] for r in quality_classifier.rate_texts(spark, docs, no_labels).collect()} == {0.5}
    assert quality_classifier.rate_texts(spark, docs, labels).where("score BETWEEN 0 AND 1").count() == 5
    assert quality_classifier.drop_poor_texts(spark, docs, labels).columns == docs.columns
    assert quality_classifier.rate_texts(spark, docs.limit(0), labels).count() == 0
