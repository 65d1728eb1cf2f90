"""Benchmark decontamination: find and remove benchmark passages in training texts.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lower-cased. Every run of ``WINDOW`` words of a benchmark item is a window; an
item with fewer words is one window. The windows' hashes go to the executors as
a set of bounded size. Each training text is scanned once, every hash hit is
compared with the item's words, and the words inside confirmed windows are hit.

A benchmark with more than ``MAX_WINDOWS`` windows is handled in blocks, one
scan of the texts for each, whose hits are then put together by document.

Null texts and texts without words have no hits; null items and items without
words have no windows; repeated items count by their id; an empty benchmark hits
nothing. Only the named columns are read, so other columns may have any name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tenantscope.llm import text_arrays
from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

WINDOW = 10
MAX_WINDOWS = 2_000_000
_SLOTS = 20  # bits of the table that most windows are ruled out by
_SPACED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32
                for b in range(256))


class PassageSet:
    """The windows of some benchmark items, as sorted hashes with their places in the items."""

    def __init__(self, items: list[tuple[str, str]], size: int = WINDOW):
        texts = pa.array([text for _, text in items], pa.large_string())
        self.ids = [item for item, _ in items]
        self.words = [(text or "").encode().translate(_SPACED).split() for _, text in items]
        found: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}
        for row, data, offsets in text_arrays.chunks(texts):
            words = text_arrays.find_words(text_arrays.LOWER[data], offsets, text_arrays.ALPHANUMERIC)
            counts, rows = words.counts, words.rows()
            for length in np.unique(np.minimum(counts[counts > 0], size)).tolist():
                at = words.window_starts(length)
                if length < size:
                    at = at[counts[rows[at]] == length]
                owner = rows[at]
                found.setdefault(length, []).append(
                    (words.window_hashes(at, length), owner + row, at - words.first[owner]))
        self.windows = {}
        for length, parts in found.items():
            hashes, owners, places = map(np.concatenate, zip(*parts))
            order = np.argsort(hashes, kind="stable")
            slots = np.zeros(1 << _SLOTS, bool)
            slots[hashes >> np.uint64(64 - _SLOTS)] = True
            self.windows[length] = (slots, hashes[order], owners[order], places[order])

    def hits(self, words: text_arrays.Words, data: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Confirmed windows as (first word, number of words, item)."""
        for length, (slots, hashes, owners, places) in self.windows.items():
            at = words.window_starts(length)
            values = words.window_hashes(at, length)
            maybe = np.flatnonzero(slots[values >> np.uint64(64 - _SLOTS)])
            at, values = at[maybe], values[maybe]
            low, high = np.searchsorted(hashes, values, "left"), np.searchsorted(hashes, values, "right")
            for k in np.flatnonzero(high > low).tolist():
                word = int(at[k])
                said = data[words.starts[word]:words.ends[word + length - 1]].tobytes().translate(_SPACED).split()
                for entry in range(low[k], high[k]):
                    owner, place = owners[entry], places[entry]
                    if self.words[owner][place:place + length] == said:
                        yield word, length, int(owner)


def _scan(texts: pa.Array, passages: PassageSet) -> Iterator[tuple[int, list[dict], list[str]]]:
    """For each text: its number of words, its hit spans (merged, in order) and the items hit."""
    for _, data, offsets in text_arrays.chunks(texts):
        words = text_arrays.find_words(text_arrays.LOWER[data], offsets, text_arrays.ALPHANUMERIC)
        by_row: dict[int, list[tuple[int, int, int]]] = {}
        hits = list(passages.hits(words, data))
        rows = np.searchsorted(words.first, [hit[0] for hit in hits], side="right") - 1
        for row, hit in zip(rows.tolist(), hits):
            by_row.setdefault(row, []).append(hit)
        for row, count in enumerate(words.counts.tolist()):
            found = by_row.get(row, [])
            merged: list[list[int]] = []
            for word, length, _ in sorted(found):
                if merged and word <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], word + length)
                else:
                    merged.append([word, word + length])
            base = int(words.first[row])
            spans = [{"first_word": a - base, "end_word": b - base,
                      "start_byte": int(words.starts[a] - offsets[row]),
                      "end_byte": int(words.ends[b - 1] - offsets[row])} for a, b in merged]
            yield count, spans, sorted({passages.ids[owner] for _, _, owner in found})


def passage_blocks(items: DataFrame, id_column: str = "item_id", text_column: str = "text",
                   size: int = WINDOW, max_windows: int = MAX_WINDOWS) -> Iterator[PassageSet]:
    """The benchmark's windows in sets of at most ``max_windows`` (or one item)."""
    block, windows = [], 0
    rows = items.select(F.col(id_column).cast("string").alias("item"), F.col(text_column).alias("text"))
    for row in rows.where("item IS NOT NULL AND text IS NOT NULL").toLocalIterator():
        count = len(row["text"].encode().translate(_SPACED).split())
        if not count:
            continue
        if block and windows + count > max_windows:
            yield PassageSet(block, size)
            block, windows = [], 0
        block.append((row["item"], row["text"]))
        windows += count
    yield PassageSet(block, size)


_HITS = ("n_words bigint, spans array<struct<first_word: bigint, end_word: bigint, start_byte: bigint, "
         "end_byte: bigint>>, items array<string>")


def find_passages(spark: SparkSession, texts: DataFrame, items: DataFrame, id_column: str = "doc_id",
                  text_column: str = "text", size: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """One row per text: its id, n_words, the spans that hold benchmark windows and the item ids.

    Spans give word positions and UTF-8 byte positions, ends exclusive.
    """
    narrow = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {narrow.schema['id'].dataType.simpleString()}, {_HITS}"
    parts = []
    for passages in passage_blocks(items, size=size, max_windows=max_windows):
        shared = spark.sparkContext.broadcast(passages)

        def scan(batches, shared=shared):
            arrow = None
            for batch in batches:
                counts, spans, found = [], [], []
                for count, where, which in _scan(batch.column("text"), shared.value):
                    counts.append(count)
                    spans.append(where)
                    found.append(which)
                arrow = arrow or pa.schema([
                    ("id", batch.schema.field("id").type), ("n_words", pa.int64()),
                    ("spans", pa.list_(pa.struct([(name, pa.int64()) for name in (
                        "first_word", "end_word", "start_byte", "end_byte")]))),
                    ("items", pa.list_(pa.string()))])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), *(pa.array(values, kind.type) for values, kind in
                                           zip((counts, spans, found), list(arrow)[1:]))], schema=arrow)

        parts.append(narrow.mapInArrow(scan, schema))
    if len(parts) == 1:
        return parts[0].withColumnRenamed("id", id_column)
    # A text has a row from each block; ids are unique.
    return reduce(DataFrame.unionAll, parts).groupBy("id").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    ).withColumnRenamed("id", id_column)


def hit_words(spans) -> F.Column:
    """Number of words inside any of the spans, which may overlap."""
    zero = F.struct(F.lit(0).cast("bigint").alias("total"), F.lit(0).cast("bigint").alias("end"))
    return F.aggregate(spans, zero, lambda done, span: F.struct(
        (done["total"] + F.greatest(span["end_word"] - F.greatest(span["first_word"], done["end"]),
                                    F.lit(0).cast("bigint"))).alias("total"),
        F.greatest(done["end"], span["end_word"]).alias("end")))["total"]


def _without(text: str, spans: list[dict]) -> str:
    """A text with the bytes of all spans cut out, which may overlap, and a line break in their place."""
    raw, done, kept = text.encode(), 0, []
    for start, end in sorted((span["start_byte"], span["end_byte"]) for span in spans):
        if start > done or not kept:
            kept.append(raw[done:start])
        done = max(done, end)
    return b"\n".join([*kept, raw[done:]]).decode()


def remove_passages(spark: SparkSession, texts: DataFrame, items: DataFrame, text_column: str = "text",
                    size: int = WINDOW, max_windows: int = MAX_WINDOWS) -> DataFrame:
    """The same rows and columns with every benchmark passage cut out of the text.

    A line break is left where a passage was. Texts without a hit stay as they are. All passages are found in the
    original text, so the result does not depend on the size of the blocks that a large benchmark comes in.
    """
    spans_column = "_" * (1 + max(map(len, texts.columns))) + "spans"  # no other column has this name
    span = pa.struct([("start_byte", pa.int64()), ("end_byte", pa.int64())])
    columns, stages = texts.columns, None
    blocks = passage_blocks(items, size=size, max_windows=max_windows)
    passages, number = next(blocks), 0
    while passages is not None:
        following = next(blocks, None)
        shared = spark.sparkContext.broadcast(passages)

        def mark(batches, shared=shared, last=following is None):
            for batch in batches:
                place = batch.schema.get_field_index(text_column)
                texts = batch.column(place)
                known = batch.schema.get_field_index(spans_column)
                spans = batch.column(known).to_pylist() if known >= 0 else [[] for _ in range(len(texts))]
                for row, (_, found, _) in enumerate(_scan(texts, shared.value)):
                    spans[row] += [{name: one[name] for name in ("start_byte", "end_byte")} for one in found]
                if known >= 0:
                    batch = batch.drop_columns([spans_column])
                if not last:
                    batch = batch.append_column(spans_column, pa.array(spans, pa.list_(span)))
                elif any(spans):
                    whole = [_without(text.as_py(), found) if found else text.as_py() for text, found in zip(texts, spans)]
                    batch = batch.set_column(place, batch.schema.field(place), pa.array(whole, texts.type))
                yield batch

        fields = texts.select(*columns).schema.fields
        if following is not None:
            fields += StructType.fromDDL(f"{spans_column} array<struct<start_byte: bigint, end_byte: bigint>>").fields
        texts = texts.mapInArrow(mark, StructType(fields))
        if following is not None:
            # Written, so that the next block's set can take this one's place in memory.
            stages = stages or Stages(spark, "passages")
            texts = stages.keep(f"marked-{number}", texts)
            shared.unpersist()
        passages, number = following, number + 1
    return texts


def contamination_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark hits of every document: words, words hit, and a digest of the items found."""
    found = find_passages(spark, read_parquet_table(spark, source_dir, "documents"),
                          read_parquet_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", hit_words(F.col("spans")).alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"), "spans")
