"""Quality classifier: gradient-boosted trees over statistics of whole texts.

The statistics (sizes, character classes, repetition of words, word triples and
lines) are computed for every text by Spark. The trees learn from at most
``MAX_TRAINING_ROWS`` labelled rows, taken in the order of a hash of their ids,
so what the driver gathers is a small table of numbers at any corpus size.

Null texts count as empty. Texts without words get a score like any other.
Null labels are left out; without labels every score is 1/2. Repeated rows are
scored each. Only the id and text columns are read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.boosted_trees import Forest, fit
from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

MAX_TRAINING_ROWS = 50_000
THRESHOLD = 0.3
FOLDS = 5  # ids whose crc32 is divisible by this are never learned from

# Character classes by byte: lower case, upper case, digits, space, line breaks,
# sentence marks, symbols, other ASCII, and lead bytes of characters beyond ASCII.
_CLASSES = np.full(256, 7, np.int64)
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:!?'\"", b"#*$%&|<>")):
    _CLASSES[list(_bytes)] = _kind
_CLASSES[192:] = 8
_CLASSES[128:192] = 9
_KINDS = 10
_LINES = np.ones(256, bool)
_LINES[10] = False


def _distinct(rows: np.ndarray, hashes: np.ndarray, size: int) -> np.ndarray:
    """How many different hashes each row has."""
    packed = np.sort((rows.astype(np.uint64) << np.uint64(50)) | (hashes >> np.uint64(14)))
    new = np.concatenate(([True], packed[1:] != packed[:-1])) if len(packed) else np.zeros(0, bool)
    return np.bincount((packed[new] >> np.uint64(50)).astype(np.int64), minlength=size)


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of numbers for each text of a chunk."""
    size = len(offsets) - 1
    kinds = np.bincount(np.repeat(np.arange(size) * _KINDS, np.diff(offsets)) + _CLASSES[data],
                        minlength=size * _KINDS).reshape(size, _KINDS)
    chars = kinds[:, :9].sum(axis=1)
    words = text_arrays.find_words(text_arrays.LOWER[data], offsets, text_arrays.VISIBLE)
    lines = text_arrays.find_words(data, offsets, _LINES)
    rows, triples = words.rows(), words.window_starts(3)
    same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (rows[1:] == rows[:-1]))
    counts, line_counts = words.counts, lines.counts
    share = lambda part, whole: part / np.maximum(whole, 1)
    return np.column_stack([
        np.log1p(counts), share(chars, counts), share(counts, line_counts),
        *(share(kinds[:, k], chars) for k in range(9)),
        share(_distinct(rows, words.hashes, size), counts),
        share(np.bincount(rows[same], minlength=size), counts),
        share(_distinct(rows[triples], words.window_hashes(triples, 3), size), np.maximum(counts - 2, 0)),
        share(_distinct(lines.rows(), lines.hashes, size), line_counts),
    ])


def statistics(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, statistics) of every text."""
    def measure(batches):
        for batch in batches:
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                found = text_statistics(data, offsets)
                ends = pa.array((np.arange(len(found) + 1) * found.shape[1]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(found)), pa.ListArray.from_arrays(ends, pa.array(found.ravel()))],
                    names=["id", "statistics"])

    return texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(
        measure, "id long, statistics array<double>")


def held_out(id_column) -> F.Column:
    """Whether a row is kept for judging the classifier."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % FOLDS == 0


def train(measured: DataFrame, labels: DataFrame, id_column: str = "doc_id", label_column: str = "quality",
          most: int = MAX_TRAINING_ROWS) -> Forest:
    """Fit the trees to labelled rows that are not held out, at most ``most`` of them."""
    known = labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("double").alias("label"))
    known = known.where("id IS NOT NULL AND label IS NOT NULL").where(~held_out("id"))
    rows = measured.join(known, "id").orderBy(F.xxhash64("id"), "id", "label").limit(most)
    found = rows.select("statistics", "label").toPandas()
    values = np.array(found["statistics"].tolist(), float).reshape(len(found), -1 if len(found) else 0)
    return fit(values, found["label"].to_numpy(float))


def scores(spark: SparkSession, measured: DataFrame, forest: Forest) -> DataFrame:
    """(id, score) of every measured text."""
    shared = spark.sparkContext.broadcast(forest)

    def score(batches):
        for batch in batches:
            values = batch.column("statistics")
            rows = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else (
                np.zeros((0, 1)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(shared.value.scores(rows))],
                                             names=["id", "score"])

    return measured.mapInArrow(score, "id long, score double")


def rate_texts(spark: SparkSession, texts: DataFrame, labels: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """(id, score) of every text by trees fitted to the labels."""
    measured = Stages(spark, "quality_classifier").keep("statistics", statistics(texts, id_column, text_column))
    return scores(spark, measured, train(measured, labels, id_column)).withColumnRenamed("id", id_column)


def drop_poor_texts(spark: SparkSession, texts: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """The rows of ``texts`` whose score reaches the threshold."""
    rated = rate_texts(spark, texts, labels, id_column, text_column)
    return texts.join(rated.where(F.col("score") >= THRESHOLD).select(id_column), id_column, "left_semi")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score and verdict for every document, learned from the table of labels."""
    rated = rate_texts(spark, read_parquet_table(spark, source_dir, "documents"),
                       read_parquet_table(spark, source_dir, "labels"))
    return rated.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
