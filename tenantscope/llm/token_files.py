"""Token ids of a corpus in compressed files, in the order of the document ids.

Texts are encoded with the tokenizers library, and an end id follows each one.
Files are Parquet tables of segments. A segment holds the ids of whole documents as
blocks of ``BLOCK_IDS`` ids, coded together by an adaptive range coder and each stored
with a CRC-32 of its ids, plus the documents' ids and lengths. Any segment can be read
alone, and a damaged block is reported instead of returned.

Null texts count as empty and have only the end id. Ids of documents must be unique
integers. Only the named columns are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.byte_pairs import shared_vocabulary
from tenantscope.llm.pretokens import PieceCache, library_pieces
from tenantscope.llm.range_coder import decode_blocks, encode_blocks
from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

END_ID = 0
BLOCK_IDS = 256
SEGMENT_IDS = 1 << 20  # larger segments are coded faster and take more memory

_SEGMENTS = pa.schema([
    ("shard", pa.int32()), ("segment", pa.int64()), ("n_ids", pa.int64()), ("docs", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int64())), ("checks", pa.list_(pa.int64())), ("blocks", pa.list_(pa.binary()))])
_SEGMENTS_SQL = ("shard int, segment long, n_ids long, docs array<long>, lengths array<long>, checks array<long>, "
                 "blocks array<binary>")


@lru_cache(maxsize=2)
def _library(definition: str) -> PieceCache:
    """The library's tokenizer behind a memory of pieces, one for all tasks of a Python worker."""
    return library_pieces(definition)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


def write_token_files(spark: SparkSession, texts: DataFrame, folder: str, vocabulary: str | None = None,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode all texts into segments under ``folder``, in ascending order of their ids."""
    shared = shared_vocabulary(spark, vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, shard, number = _library(shared.value), TaskContext.get().partitionId(), 0
        docs: list[int] = []
        ids: list[np.ndarray] = []
        size = 0

        def coded() -> pa.RecordBatch:
            flat = np.concatenate(ids)
            cut = np.split(flat, range(BLOCK_IDS, len(flat), BLOCK_IDS))
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "segment": number, "n_ids": len(flat), "docs": docs, "lengths": [len(x) for x in ids],
                "checks": [_checksum(x) for x in cut], "blocks": encode_blocks(cut)}], schema=_SEGMENTS)

        for batch in batches:
            names = batch.column("id").to_pylist()
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                tokens, ends = pieces.encode(data, offsets)
                for k, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
                    docs.append(names[row + k])
                    ids.append(np.append(tokens[a:b], np.int32(END_ID)))
                    size += b - a + 1
                    if size >= SEGMENT_IDS:
                        yield coded()
                        docs, ids, size, number = [], [], 0, number + 1
        if docs:
            yield coded()

    ordered = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    ordered.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(write, _SEGMENTS_SQL).write.parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, start, ids) of every document; start counts the ids of all documents before it."""
    segments = spark.read.schema(_SEGMENTS_SQL).parquet(folder)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield from _documents(batch.slice(k, 1).to_pylist())

    found = segments.mapInArrow(read, "shard int, segment long, doc_id long, within long, ids array<int>")
    # Sums over the shards first, so that no task sees the segments of all of them.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    before = lambda window: F.coalesce(F.sum("n_ids").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before(Window.orderBy("shard")).alias("shard_start"))
    starts = segments.select("shard", "segment", before(Window.partitionBy("shard").orderBy("segment")).alias("start"))
    starts = starts.join(shards, "shard").select("shard", "segment", (F.col("start") + F.col("shard_start")).alias("start"))
    return found.join(starts, ["shard", "segment"]).select("doc_id", (F.col("start") + F.col("within")).alias("start"), "ids")


def _documents(segments: list[dict]) -> Iterator[pa.RecordBatch]:
    """Decode segments and cut them into documents."""
    for row in segments:
        parts = decode_blocks(row["blocks"], [min(BLOCK_IDS, row["n_ids"] - k * BLOCK_IDS) for k in range(len(row["checks"]))])
        for k, (part, check) in enumerate(zip(parts, row["checks"])):
            if _checksum(part) != check:
                raise ValueError(f"block {k} of segment {row['segment']} in shard {row['shard']} is damaged")
        ends = np.concatenate(([0], np.cumsum(row["lengths"])))
        size = len(row["docs"])
        yield pa.RecordBatch.from_arrays([
            pa.array([row["shard"]] * size, pa.int32()), pa.array([row["segment"]] * size, pa.int64()),
            pa.array(row["docs"], pa.int64()), pa.array(ends[:-1]),
            pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.concatenate(parts).astype(np.int32))),
        ], names=["shard", "segment", "doc_id", "within", "ids"])


def stored_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Write the documents' token files and report every document as read back from them."""
    folder = f"{Stages(spark, 'token_files').folder}/tokens"
    write_token_files(spark, read_parquet_table(spark, source_dir, "documents"), folder, vocabulary)

    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        return pa.array([_checksum(x.values.to_numpy()) for x in lists], pa.int64())

    # The checksum is taken where the ids are decoded; the join then only moves numbers.
    return read_token_files(spark, folder).select(
        "doc_id", "start", F.size("ids").cast("bigint").alias("n_tokens"), checksum("ids").alias("ids_crc32"))
