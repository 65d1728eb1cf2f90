"""Phrases whose words occur together much more often than apart, for each language.

Shards of the texts are mined on their own. A phrase that occurs ``least`` times in
all must reach its share of that number in some shard, where the shard's share is
that of the language's words. So the phrases that are frequent in some shard hold all
that are frequent overall. A second pass over the texts counts just these, exactly.
The texts are dealt out once, so that all shards are of a size.

The second pass knows the candidates by a bitmap of their hashes, whose size is fixed.
Others that pass it by chance are counted too and then dropped, so it costs work but
never changes a result. With more than ``least`` shards, the local share is a single
occurrence and every phrase of a shard is reported; raise ``least`` with the corpus,
or ``SHARD_WORDS`` with the memory of the executors.

Null texts are empty, and a null language is ``und``. Repeated rows count each.
Languages without frequent phrases give no rows. Only the named columns are read.
"""

from __future__ import annotations

import ctypes
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

LEAST = 100
LONGEST = 5
MOST = 2000
SHARD_WORDS = 12_000_000
COUNTED_WORDS = 2_000_000  # words that are counted at once; their text is kept too
SHARD_BYTES = 1 << 28
HELD_PHRASES = 600_000  # a task adds up the counts of so many phrases before it passes them on
BITMAP_BITS = 27
_BATCH = 1 << 16
_BLOCK = 1 << 18
_PARTS = 8
_ROWS = 1 << 10
_RANKED_PARTS = 64

# Phrases never cross these bytes.
BREAK = np.zeros(256, bool)
BREAK[[*b".,;:!?", *range(10, 14)]] = True
WORD = ~BREAK
WORD[[9, 32]] = False


@dataclass
class Shard:
    """Words of one language: hashes, which of them begin a piece, and their spans in lower-case bytes."""

    hashes: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray

    def windows(self, found) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (size, hashes, first places, counts) of the phrases of each size that ``found`` lets pass.

        ``found`` takes different hashes and their counts. Only phrases whose parts have passed are tried. The
        phrases of a size come in several parts, by their hashes.
        """
        words = text_arrays.Words(self.starts, self.ends, self.hashes, np.array([0, len(self.hashes)]))
        at = np.arange(len(self.hashes), dtype=np.int32)
        for size in range(1, LONGEST + 1):
            every = np.empty(len(at), np.uint64)
            for start in range(0, len(at), _BLOCK):
                every[start:start + _BLOCK] = words.window_hashes(at[start:start + _BLOCK], size)
            alive = np.zeros(len(at), bool)
            for part in range(_PARTS):
                inside = np.flatnonzero(every % np.uint64(_PARTS) == part)
                hashes = every[inside]
                order = np.argsort(hashes)
                hashes, inside = hashes[order], inside[order]
                first = np.flatnonzero(np.concatenate(([len(hashes) > 0], hashes[1:] != hashes[:-1])))
                counts = np.diff(first, append=len(hashes))
                hashes = hashes[first]
                passed = found(hashes, counts)
                alive[inside[np.repeat(passed, counts)]] = True
                yield size, hashes[passed], at[inside[first[passed]]], counts[passed]
            at = at[alive]
            # A longer phrase needs two neighbouring ones of this size. Those of several words overlap, so only
            # single words can be in different pieces.
            at = at[:-1][at[1:] == at[:-1] + 1]
            if size == 1:
                at = at[~self.begins[at + 1]]

    def phrases(self, at: np.ndarray, size: int) -> pa.Array:
        """The ``size`` words from each place on, with a space between them."""
        words = (at[:, None].astype(np.int64) + np.arange(size)).ravel()
        starts = self.starts[words].astype(np.int64)
        lengths = self.ends[words] - starts + 1
        ends = np.cumsum(lengths)
        text = self.data[np.repeat(starts - ends + lengths, lengths) + np.arange(lengths.sum())]
        text[ends - 1] = 32
        last = ends[size - 1::size]
        text = np.delete(text, last - 1)
        offsets = np.concatenate(([0], last - np.arange(1, len(at) + 1)))
        return pa.Array.from_buffers(pa.large_string(), len(at),
                                     [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text)])


def _give_back_memory() -> None:
    """Return freed memory to the system; a worker lives on after its task, beside others."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The rows of a batch, some of one language at a time."""
    for start in range(0, batch.num_rows, _ROWS):
        part = batch.slice(start, _ROWS)
        languages = part.column("lang").dictionary_encode()
        codes = languages.indices.to_numpy()
        order = np.argsort(codes, kind="stable")
        borders = np.searchsorted(codes[order], np.arange(len(languages.dictionary) + 1))
        for k, language in enumerate(languages.dictionary.to_pylist()):
            yield language, part.take(pa.array(order[borders[k]:borders[k + 1]]))


def _parts(batch: pa.RecordBatch, seed: int, with_text: bool) -> Iterator[list[np.ndarray]]:
    """The fields of a shard for every chunk of texts."""
    for _, data, offsets in text_arrays.chunks(batch.column("text")):
        data = text_arrays.LOWER[data]
        words = text_arrays.find_words(data, offsets, WORD)
        breaks = np.cumsum(BREAK[data], dtype=np.int32)[words.starts] if len(words.starts) else words.starts
        begins = np.ones(len(breaks), bool)
        begins[1:] = breaks[1:] != breaks[:-1]
        begins[words.first[:-1][words.counts > 0]] = True
        part = [words.hashes + np.uint64(seed), begins]
        # The byte after the last word may be beyond the texts.
        yield [*part, words.starts, words.ends, np.append(data, np.uint8(32))] if with_text else part


def _joined(parts: list[list[np.ndarray]]) -> Shard:
    """One shard of all parts, which are let go of field by field."""
    fields = [list(field) for field in zip(*parts)]
    parts.clear()
    if len(fields) > 2:
        base = np.cumsum([0, *map(len, fields[4][:-1])])
        for field in fields[2:4]:
            field[:] = [(places + start).astype(np.uint32) for places, start in zip(field, base)]
    out = []
    for field in fields:
        out.append(np.concatenate(field))
        field.clear()
    return Shard(*out, *[np.zeros(0, np.uint32)] * (5 - len(out)))


def shards(batches: Iterator[pa.RecordBatch], most: int, with_text: bool) -> Iterator[tuple[str, int, Shard]]:
    """Yield (language, its words in all texts, shard) for about ``most`` words at a time."""
    parts: dict[str, list[list[np.ndarray]]] = defaultdict(list)
    totals: dict[str, int] = {}
    # Many small arrays that live long would keep freed memory from being used again.
    room = [] if with_text else [np.empty(most, np.uint64), np.empty(most, bool)]
    words = size = 0
    for batch in batches:
        for language, rows in _by_language(batch):
            totals[language] = rows.column("total")[0].as_py()
            for part in _parts(rows, zlib.crc32(language.encode()), with_text):
                end = words + len(part[0])
                if room and end <= most:
                    for k, space in enumerate(room):
                        space[words:end] = part[k]
                        part[k] = space[words:end]
                parts[language].append(part)
                words, size = end, size + len(part[-1])
                if words >= most or size >= SHARD_BYTES:
                    yield from ((name, totals[name], _joined(parts.pop(name))) for name in list(parts))
                    words = size = 0
                    _give_back_memory()
    yield from ((name, totals[name], _joined(parts.pop(name))) for name in list(parts))
    room.clear()
    _give_back_memory()


def _batches(names: list[str], *columns) -> Iterator[pa.RecordBatch]:
    table = pa.table(list(columns), names=names)
    yield from table.to_batches(_BATCH)


def _same(value, size: int, kind: pa.DataType) -> pa.Array:
    return pa.repeat(pa.scalar(value, kind), size)


def word_totals(texts: DataFrame) -> DataFrame:
    """(lang, total) with the number of words of every language."""
    def count(batches):
        for batch in batches:
            for language, rows in _by_language(batch):
                total = 0
                for _, data, offsets in text_arrays.chunks(rows.column("text")):
                    inside = WORD[data]
                    begins = inside.copy()
                    begins[1:] &= ~inside[:-1]
                    # A word that begins a text may follow the last byte of another.
                    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
                    total += int(begins.sum() + (inside[edges] & inside[edges - 1]).sum())
                yield pa.RecordBatch.from_arrays([pa.array([language]), pa.array([total])], names=["lang", "total"])

    return texts.select("lang", "text").mapInArrow(count, "lang string, total long").groupBy("lang").agg(
        F.sum("total").alias("total"))


def mined(texts: DataFrame, least: int) -> DataFrame:
    """(lang, hash, gain) of the phrases that are frequent in a shard.

    ``gain`` is how far a phrase exceeds what the shard may hold of it unreported. A row with a null hash adds
    that allowance for each shard.
    """
    def mine(batches):
        for language, total, shard in shards(batches, SHARD_WORDS, False):
            if not len(shard.hashes):
                continue
            share = -(-least * len(shard.hashes) // total)
            yield from _batches(["lang", "hash", "gain"], pa.array([language]), pa.array([None], pa.int64()),
                                pa.array([share - 1]))
            for _, hashes, _, counts in shard.windows(lambda hashes, counts: counts >= share):
                yield from _batches(["lang", "hash", "gain"], _same(language, len(hashes), pa.string()),
                                    pa.array(hashes.view(np.int64)), pa.array(counts - share + 1))

    return texts.mapInArrow(mine, "lang string, hash long, gain long")


def _bitmap(found: DataFrame, least: int) -> np.ndarray:
    """A bitmap of the hashes of all phrases that may occur ``least`` times; its size is fixed."""
    allowed = found.where("hash IS NULL").groupBy("lang").agg(F.sum("gain").alias("allowed"))
    able = found.where("hash IS NOT NULL").groupBy("lang", "hash").agg(F.sum("gain").alias("gain")).join(
        allowed, "lang").where(F.col("gain") + F.col("allowed") >= least)
    bit = F.shiftrightunsigned("hash", 64 - BITMAP_BITS)
    words = able.groupBy(F.shiftright(bit, 6).alias("place")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(hash, {64 - BITMAP_BITS}) & 63 AS INT))")).alias("bits"))
    rows = words.toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.int64)
    bitmap[rows["place"].to_numpy()] = rows["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _summed(parts: list[pa.Table]) -> pa.Table:
    """One row for each phrase, with the sum of its counts."""
    table = pa.concat_tables(parts)
    _, first, which = np.unique(table["hash"].to_numpy(), return_index=True, return_inverse=True)
    counts = np.zeros(len(first), np.int64)
    np.add.at(counts, which, table["a"].to_numpy())
    return table.take(pa.array(first)).set_column(3, "a", pa.array(counts)).combine_chunks()


def counted(spark: SparkSession, texts: DataFrame, bitmap: np.ndarray, least: int) -> DataFrame:
    """(lang, phrase, size, a) of all phrases that occur at least ``least`` times."""
    shared = spark.sparkContext.broadcast(bitmap)

    def known(hashes: np.ndarray, _) -> np.ndarray:
        bits = hashes >> np.uint64(64 - BITMAP_BITS)
        return (shared.value[bits >> np.uint64(6)] >> (bits & np.uint64(63))) & np.uint64(1) > 0

    def count(batches):
        held: list[pa.Table] = []
        rows = 0
        for language, _, shard in shards(batches, COUNTED_WORDS, True):
            for size, hashes, at, counts in shard.windows(known):
                for start in range(0, len(at), _BATCH):
                    part = slice(start, start + _BATCH)
                    found = shard.phrases(at[part], size).cast(pa.string())
                    held.append(pa.table({
                        "lang": _same(language, len(found), pa.string()), "phrase": found,
                        "size": _same(size, len(found), pa.int32()), "a": counts[part], "hash": hashes[part]}))
                    rows += len(found)
            if rows > HELD_PHRASES:
                held = [_summed(held)]
                rows = len(held[0])
                if rows > HELD_PHRASES * 3 // 4:
                    yield from held.pop().drop_columns("hash").to_batches(_BATCH)
                    rows = 0
        if held:
            yield from _summed(held).drop_columns("hash").to_batches(_BATCH)
        held.clear()
        _give_back_memory()

    rows = texts.mapInArrow(count, "lang string, phrase string, size int, a long")
    return rows.groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def frequent_phrases(spark: SparkSession, texts: DataFrame, stages: Stages, least: int = LEAST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to five words with ``least`` occurrences, and the number of words of each language."""
    totals = stages.keep("totals", word_totals(texts))
    words = totals.agg(F.sum("total")).first()[0] or 0
    texts = texts.join(totals, "lang").select("lang", "text", "total")
    cores = spark.sparkContext.defaultParallelism
    # Few large shards leave fewer phrases to count than many small ones. They are dealt out evenly: what is left over
    # from a task with too many words would be a small shard, in which nearly every phrase reaches its share.
    dealt = texts.repartition(max(-(-words * 21 // (20 * SHARD_WORDS)), cores))
    bitmap = _bitmap(stages.keep("mined", mined(dealt, least)), least)
    # Every task reports nearly all frequent phrases, so more tasks than the cores need only repeat them.
    return stages.keep("phrases", counted(spark, texts.coalesce(2 * cores), bitmap, least)), totals


def scored(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of several words, by the cut that speaks least for them."""
    cuts = phrases.where("size > 1").withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "right", F.expr("substring_index(phrase, ' ', cut - size)"))
    part = lambda side, count: phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(count))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"]).join(totals, "lang")
    whole = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = cuts.withColumn("above", whole("a") * 1000 * whole("total")).withColumn("below", whole("l") * whole("r"))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r"))
    return cuts.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(lowest.alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")


def without_parts(phrases: DataFrame, frequent: DataFrame) -> DataFrame:
    """Drop phrases that occur only within a longer one.

    A phrase between the two in length occurs as often, so those with one more word tell.
    """
    longer = frequent.where("size > 2")
    shorter = F.explode(F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)")))
    within = longer.select("lang", shorter.alias("phrase"), "a").distinct()
    return phrases.join(within, ["lang", "phrase", "a"], "left_anti")


def collocations(spark: SparkSession, texts: DataFrame, least: int = LEAST, most: int = MOST,
                 language_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``most`` best phrases of each language, with their rank."""
    texts = texts.select(F.coalesce(F.col(language_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    frequent, totals = frequent_phrases(spark, texts, Stages(spark, "phrases"), least)
    found = without_parts(scored(frequent, totals), frequent)
    # The best of each part first, so that no task ranks all phrases of a language.
    for part in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKED_PARTS))], ["lang"]):
        order = Window.partitionBy(*part).orderBy(F.desc("score"), F.desc("a"), "phrase")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collocations of all documents."""
    return collocations(spark, read_parquet_table(spark, source_dir, "documents"))
