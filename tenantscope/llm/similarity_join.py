"""Join of near-equal texts: word-shingle sets with a Jaccard similarity of 3/4 or more.

A text's set holds the hashes of its 5-word shingles (A-Z lower-cased, words
between white space). Every pair that reaches the threshold is found:

1. Texts with equal sets are one class, and one of them stands for it.
2. Shingles have one order for all texts, those known to be common last. Two
   linked sets share a shingle among the first quarter (plus one) of either, so
   only those become keys.
3. Within a key and a band of similar sizes, each text is first compared with one
   anchor. That joins groups of near copies by a number of comparisons in
   proportion to their texts. Keys whose texts are all connected then need no
   further work.
4. The texts of the other keys are compared in tiles of bounded size, ordered by
   set size. Bitmap signatures of the sets bound the overlap from above: each bit
   set in one signature alone is an element the other set lacks. So does a key's place
   in a set, as nothing before the first shared key is shared. A pair that shares
   many keys is passed on by the first of them. Pairs that could still reach the threshold
   are bounded once more by bitmaps that grow with the
   sets, and the rest are decided by intersecting their sorted sets.

Texts without words, and nulls, have an empty set and link with nothing. Texts of
fewer than five words have one shingle, the whole text. Repeated rows of a text are
members of its class; ids must be unique. Only the id and text columns are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.components import connected_components
from tenantscope.llm.staging import Stages
from tenantscope.sources.tables import read_parquet_table

SHINGLE = 5
SIGNATURE_BITS = 1024
TILE_ROWS = 1024
FIRST_KEYS = 16  # keys of each text by which a pair that was met before is recognised
MAX_COMMON = 500_000  # shingles whose place in the order is broadcast
_NO_KEY = 2**31 - 1  # fills up the first keys of short texts
_HASH_BITS = np.uint64(48)
_ROW_BITS = np.uint64(50)
_HASH = np.uint64((1 << 48) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' sets as (row, 48-bit hash), sorted by both, without repeats."""
    words = text_arrays.find_words(text_arrays.LOWER[data], offsets, text_arrays.VISIBLE)
    rows, at = words.rows(), words.window_starts(SHINGLE)
    parts = [(rows[at], words.window_hashes(at, SHINGLE))]
    counts = words.counts
    for size in range(1, SHINGLE):
        short = np.flatnonzero(counts == size)
        parts.append((short, words.window_hashes(words.first[short], size)))
    values = np.concatenate([(row.astype(np.uint64) << _HASH_BITS) | (value >> np.uint64(16))
                             for row, value in parts])
    values.sort()
    if len(values):
        values = values[np.concatenate(([True], values[1:] != values[:-1]))]
    return (values >> _HASH_BITS).astype(np.int64), values & _HASH


def _count_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that several texts of a batch hold, with the number of texts."""
    for batch in batches:
        found = [shingle_sets(data, offsets)[1] for _, data, offsets in text_arrays.chunks(batch.column("text"))]
        values = np.sort(np.concatenate([np.zeros(0, np.uint64), *found]))
        first = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else values
        counts = np.diff(np.append(first, len(values)).astype(np.int64))
        often = counts > 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(values[first.astype(np.int64)[often]].astype(np.int64)), pa.array(counts[often])],
            names=["shingle", "n"])


def common_shingles(texts: DataFrame, stages: Stages, most: int = MAX_COMMON) -> np.ndarray:
    """Hashes of the most widespread shingles, rarest first; ``most`` at most.

    This only settles the order in which shingles become keys: links are found
    under any order, but keys that many texts share cost more comparisons. Of the
    last class of equally widespread shingles, those with the smallest hashes fill the list.
    """
    counts = texts.mapInArrow(_count_common, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    spread = F.floor(8 * F.log2("n")).cast("int")
    counts = stages.keep("common", counts.withColumn("spread", spread))
    classes = counts.groupBy("spread").count().toPandas().sort_values("spread", ascending=False)
    total = classes["count"].cumsum()
    whole = classes["spread"][total <= most]
    rest = classes[total > most][:1]
    listed = F.col("spread").isin([int(value) for value in whole])
    for value, count in zip(rest["spread"], rest["count"]):
        share = 0.99 * (most - int(classes["count"][total <= most].sum())) / count  # hashes are spread evenly
        listed |= (F.col("spread") == int(value)) & (F.col("shingle") < int(share * 2**48))
    rows = counts.where(listed).select("shingle", "n").toPandas()
    return rows.sort_values(["n", "shingle"])["shingle"].to_numpy(np.int64).astype(np.uint64)


def _in_order(rows: np.ndarray, values: np.ndarray, common: np.ndarray, ranks: np.ndarray,
              slots: np.ndarray) -> np.ndarray:
    """(row, place in the order) packed and sorted: rare shingles by hash, then common ones by rank."""
    places = values.copy()
    if len(common):
        maybe = np.flatnonzero(slots[values >> np.uint64(28)])
        found = np.minimum(np.searchsorted(common, values[maybe]), len(common) - 1)
        hit = common[found] == values[maybe]
        places[maybe[hit]] = (np.uint64(1) << _HASH_BITS) | ranks[found[hit]]
    places |= rows.astype(np.uint64) << _ROW_BITS
    places.sort()
    return places


_SKETCH = "id long, digest long, n_shingles long, keys array<int>, signature binary, outline binary"


def _outlines(rows: np.ndarray, values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """A bitmap for each text that grows with its set: the power of two from 1.5 bits an element on."""
    sizes = np.maximum(SIGNATURE_BITS, 1 << np.ceil(np.log2(np.maximum(1.5 * counts, 1))).astype(np.int64))
    ends = np.concatenate(([0], np.cumsum(sizes)))
    bits = np.zeros(ends[-1], bool)
    bits[ends[rows] + (values & (sizes[rows] - 1).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(pa.binary(), len(counts), [
        None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits))])


def sketches(spark: SparkSession, texts: DataFrame, common: np.ndarray) -> DataFrame:
    """For each text: a digest of its set, the set's size, its keys and its bitmap signature."""
    order = np.argsort(common)
    slots = np.zeros(1 << 20, bool)
    slots[common >> np.uint64(28)] = True
    shared = spark.sparkContext.broadcast((common[order], order.astype(np.uint64), slots))

    def sketch(batches):
        for batch in batches:
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                size = len(offsets) - 1
                rows, values = shingle_sets(data, offsets)
                counts = np.bincount(rows, minlength=size)
                first = np.concatenate(([0], np.cumsum(counts)))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(text_arrays.mix(values), dtype=np.uint64)))
                digests = text_arrays.mix(sums[first[1:]] - sums[first[:-1]])
                bits = np.zeros((size, SIGNATURE_BITS), bool)
                bits[rows, (values % np.uint64(SIGNATURE_BITS)).astype(np.int64)] = True
                kept = np.where(counts > 0, counts - (3 * counts + 3) // 4 + 1, 0)
                places = _in_order(rows, values, *shared.value)
                keys = places[np.arange(len(places)) - first[rows] < kept[rows]].astype(np.uint32).view(np.int32)
                ends = np.concatenate(([0], np.cumsum(kept))).astype(np.int32)
                width = SIGNATURE_BITS // 8
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(row, size), pa.array(digests.view(np.int64)), pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(keys)),
                    pa.Array.from_buffers(pa.binary(), size, [
                        None, pa.py_buffer((np.arange(size + 1) * width).astype(np.int32)),
                        pa.py_buffer(np.packbits(bits, axis=1))]),
                    _outlines(rows, values, counts),
                ], names=["id", "digest", "n_shingles", "keys", "signature", "outline"])

    return texts.mapInArrow(sketch, _SKETCH)


def _reachable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose outlines leave room for a link.

    The longer outline is folded to the length of the other.
    """
    for batch in batches:
        kept = []
        for size_a, size_b, a, b in zip(*(batch.column(name).to_pylist() for name in ("size_a", "size_b", "a_bits", "b_bits"))):
            a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            width = min(len(a), len(b))
            a, b = (np.bitwise_or.reduce(x.reshape(-1, width)) for x in (a, b))
            most = min(size_a - int(np.bitwise_count(a & ~b).sum()), size_b - int(np.bitwise_count(b & ~a).sum()))
            kept.append(7 * most >= 3 * (size_a + size_b))
        yield pa.RecordBatch.from_arrays(
            [batch.column(name).filter(pa.array(kept, pa.bool_())) for name in ("a", "b")], names=["a", "b"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs (a, b, text_a, text_b) whose sets reach the threshold."""
    for whole in batches:
        for start in range(0, whole.num_rows, 500):
            batch = whole.slice(start, 500)
            sets = []
            for name in ("text_a", "text_b"):
                parts = [(rows + row, values) for row, data, offsets in text_arrays.chunks(batch.column(name))
                         for rows, values in [shingle_sets(data, offsets)]]
                rows, values = map(np.concatenate, zip(*parts))
                sets.append((rows.astype(np.uint64) << _HASH_BITS) | values)
            size = batch.num_rows
            count = lambda packed: np.bincount((packed >> _HASH_BITS).astype(np.int64), minlength=size)
            both = count(np.intersect1d(*sets, assume_unique=True))
            linked = (both > 0) & (7 * both >= 3 * (count(sets[0]) + count(sets[1])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(name).filter(pa.array(linked)) for name in ("a", "b")], names=["a", "b"])


def verified(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) that are links: bounded by their outlines first, then decided on the texts (id, text)."""
    outline = lambda side: classes.select(F.col("id").alias(side), F.col("n_shingles").alias(f"size_{side}"),
                                          F.col("outline").alias(f"{side}_bits"))
    near = F.col("size_a").between(0.75 * F.col("size_b"), F.col("size_b") / 0.75)
    pairs = pairs.join(outline("a"), "a").join(outline("b"), "b").where(near).mapInArrow(_reachable, "a long, b long")
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(_linked, "a long, b long")


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of a tile that are not connected yet and whose signatures allow a link.

    Rows arrive by tile and set size. Each pass pairs every row with the one
    ``apart`` places further on; a row drops out once its tile or size band ends.
    """
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [rest, batch]).combine_chunks()
        rest = table.to_batches()[0] if table.num_rows else None
        if rest is None:
            continue
        tile = np.stack([table.column(name).to_numpy() for name in ("key", "low", "high")])
        last = np.flatnonzero((tile != tile[:, -1:]).any(axis=0))
        cut = int(last[-1]) + 1 if len(last) else 0
        if cut:
            yield _tile_pairs(rest.slice(0, cut))
        rest = rest.slice(cut)
    if rest is not None:
        yield _tile_pairs(rest)


def _tile_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    key, low, high, block, ids, label, size, place = (
        batch.column(name).to_numpy() for name in ("key", "low", "high", "block", "id", "label", "n_shingles", "place"))
    bits = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint64).reshape(len(key), -1)
    earlier = batch.column("first_keys").flatten().to_numpy().reshape(len(key), FIRST_KEYS)
    earlier = np.where(np.arange(FIRST_KEYS) < place[:, None], earlier, _NO_KEY)
    active, apart, found = np.arange(len(key)), 0, []
    while len(active):
        apart += 1
        active = active[active + apart < len(key)]
        other = active + apart
        near = (key[active] == key[other]) & (low[active] == low[other]) & (high[active] == high[other]) & (
            4 * size[active] >= 3 * size[other])
        active, other = active[near], other[near]
        open_ = (label[active] != label[other]) & ((low[active] == high[active]) | (block[active] != block[other]))
        a, b = active[open_], other[open_]
        alone_a = np.bitwise_count(bits[a] & ~bits[b]).sum(axis=1, dtype=np.int64)
        alone_b = np.bitwise_count(bits[b] & ~bits[a]).sum(axis=1, dtype=np.int64)
        most = np.minimum(size[a] - np.maximum(alone_a, place[a]), size[b] - np.maximum(alone_b, place[b]))
        could = 7 * most >= 3 * (size[a] + size[b])
        a, b = a[could], b[could]
        # A key that comes earlier in both texts has its own tile, which finds the pair too.
        met = (earlier[a][:, :, None] == earlier[b][:, None, :]) & (earlier[a] != _NO_KEY)[:, :, None]
        new = ~met.any(axis=(1, 2))
        found.append((ids[a[new]], ids[b[new]]))
    pairs = np.concatenate([np.zeros((0, 2), np.int64), *(np.column_stack(pair) for pair in found)])
    pairs = np.unique(np.sort(pairs, axis=1), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0].copy()), pa.array(pairs[:, 1].copy())], names=["a", "b"])


def similar_groups(spark: SparkSession, texts: DataFrame, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per text: its id, n_shingles, and component_id, the smallest id reachable by links."""
    stages = Stages(spark, "similarity_join")
    texts = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sets = stages.keep("sets", sketches(spark, texts, common_shingles(texts.select("text"), stages)))

    classes = stages.keep("classes", sets.where("n_shingles > 0").groupBy("digest", "n_shingles").agg(
        F.min("id").alias("id"), F.first("keys").alias("keys"), F.first("signature").alias("signature"),
        F.first("outline").alias("outline")))
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(4 / 3))).cast("int")
    of_key = Window.partitionBy("key").orderBy("band", "id")
    entries = classes.select("id", "n_shingles", band.alias("band"),
                             F.posexplode("keys").alias("place", "key"))
    shared = stages.keep("shared", entries.select(
        "key", "place", "id", "n_shingles", F.lag("id").over(of_key).alias("before"), F.lead("id").over(of_key).alias("after"),
        F.first("id").over(Window.partitionBy("key", "band").orderBy("id")).alias("anchor"),
    ).where("before IS NOT NULL OR after IS NOT NULL").drop("before", "after"))
    sharing = stages.keep("texts", texts.join(shared.select("id").distinct(), "id", "left_semi"))

    # One comparison for each text: with the anchor that it shares the most keys with.
    anchors = shared.where("anchor <> id").groupBy("id", "anchor").count().groupBy("id").agg(
        F.max(F.struct("count", "anchor")).alias("best"))
    links = verified(anchors.select(F.col("id").alias("a"), F.col("best.anchor").alias("b")), classes, sharing)
    near = connected_components(links, stages, "near")

    labelled = shared.join(near.select(F.col("node").alias("id"), "label"), "id", "left").select(
        "key", "place", "id", "n_shingles", F.coalesce("label", "id").alias("label"))
    whole, by_size = Window.partitionBy("key"), Window.partitionBy("key").orderBy("n_shingles", "id")
    open_ = labelled.select(
        "*", F.min("label").over(whole).alias("least"), F.max("label").over(whole).alias("most"),
        F.count("*").over(whole).alias("rows"), F.row_number().over(by_size).alias("row"),
    ).where("least <> most").select(
        "key", "place", "id", "label", F.floor((F.col("row") - 1) / TILE_ROWS).cast("int").alias("block"),
        F.floor((F.col("rows") - 1) / TILE_ROWS).cast("int").alias("last"))
    padded = F.concat("keys", F.array_repeat(F.lit(_NO_KEY), FIRST_KEYS))
    sketched = classes.select("id", "n_shingles", "signature", F.slice(padded, 1, FIRST_KEYS).alias("first_keys"))
    tiles = stages.keep("open", open_).join(sketched, "id").select(
        "*", F.explode(F.sequence(F.lit(0), "last")).alias("other"),
    ).select("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block",
             "place", "id", "label", "n_shingles", "signature", "first_keys")
    pairs = tiles.repartition("key", "low", "high").sortWithinPartitions(
        "key", "low", "high", "n_shingles", "id").mapInArrow(_compare_tiles, "a long, b long").distinct()
    more = verified(stages.keep("pairs", pairs), classes, sharing)

    label_of = lambda side: near.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
    between = more.join(label_of("a"), "a", "left").join(label_of("b"), "b", "left").select(
        F.coalesce("label_a", "a").alias("a"), F.coalesce("label_b", "b").alias("b"))
    far = connected_components(between, stages, "far")

    up = far.select(F.col("node").alias("label"), F.col("label").alias("top"))
    groups = stages.keep("groups", classes.select("id", "digest", "n_shingles").join(
        near.select(F.col("node").alias("id"), "label"), "id", "left",
    ).select("digest", "n_shingles", F.coalesce("label", "id").alias("label")).join(up, "label", "left").select(
        "digest", "n_shingles", F.coalesce("top", "label").alias("component_id")))
    return sets.select("id", "digest", "n_shingles").join(groups, ["digest", "n_shingles"], "left").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, texts: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The rows of ``texts`` that stand for their group: those with its smallest id."""
    groups = similar_groups(spark, texts, id_column, text_column)
    return texts.join(groups.where(F.col(id_column) == F.col("component_id")).select(id_column), id_column, "left_semi")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-equal documents in the whole table."""
    return similar_groups(spark, read_parquet_table(spark, source_dir, "documents"))
