"""Token counts that follow edits without encoding whole texts again.

Every text keeps a segment tree over runs of its pre-token pieces: a leaf has the
bytes and tokens of about ``LEAF_BYTES`` of text, an inner node the sums of its two
halves. An edit finds its leaves from the sums, encodes only their new text, and
changes the sums on the way to the root. The region grows by whole leaves until a
leaf border is again a border between pieces; text after such a border is split as
before, so the sum stays exact.

Edits (start, end, replacement) count code points of the old text, must not
overlap, and ends are exclusive; places beyond the text mean its end. Null texts count as
empty, null replacements as deletions. Special tokens written out in a text count as
plain text. Ids must be unique.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.byte_pairs import shared_vocabulary
from tenantscope.llm.pretokens import PieceCache, library_pieces, piece_starts

LEAF_BYTES = 256
CONTEXT = 4  # bytes before an edit that may belong to a piece it changes


@lru_cache(maxsize=2)
def _plain_pieces(definition: str) -> PieceCache:
    """One memory of pieces for all tasks of a Python worker."""
    return library_pieces(definition, special=False)


class CountTree:
    """Sums of bytes and tokens over the leaves; node k has the children 2k and 2k + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums  # shape (2, 2 * leaves), with the leaves in the second half
        self.leaves = sums.shape[1] // 2

    @classmethod
    def of_leaves(cls, sizes: np.ndarray, tokens: np.ndarray) -> CountTree:
        leaves = 1 << max(len(sizes) - 1, 0).bit_length()
        sums = np.zeros((2, 2 * leaves), np.int64)
        sums[:, leaves:leaves + len(sizes)] = sizes, tokens
        width = leaves
        while width > 1:
            sums[:, width // 2:width] = sums[:, width:2 * width].reshape(2, -1, 2).sum(axis=2)
            width //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that holds a byte, and where the leaf begins."""
        node, begin = 1, 0
        while node < self.leaves:
            node *= 2
            left = int(self.sums[0, node])
            # The end of the text belongs to the last leaf that has any.
            if place - begin >= left and self.sums[0, node + 1]:
                begin, node = begin + left, node + 1
        return node - self.leaves, begin

    def change(self, leaf: int, size: int, tokens: int) -> None:
        node = leaf + self.leaves
        step = np.array([size, tokens]) - self.sums[:, node]
        while node:
            self.sums[:, node] += step
            node //= 2


def count_leaves(data: np.ndarray, offsets: np.ndarray, pieces: PieceCache, leaf_bytes: int = LEAF_BYTES) -> list[CountTree]:
    """The trees of all texts of a chunk."""
    starts = piece_starts(data, offsets)
    # A leaf begins with the first piece in each stretch of leaf_bytes of its text.
    stretch = (starts - offsets[np.searchsorted(offsets, starts, side="right") - 1]) // leaf_bytes
    first = np.ones(len(starts), bool)
    first[1:] = stretch[1:] != stretch[:-1]
    first |= np.isin(starts, offsets)
    borders = np.append(starts[first], len(data))
    ends = np.concatenate(([0], np.cumsum(pieces.counts(data, starts))))[np.append(np.flatnonzero(first), len(starts))]
    sizes, tokens, bounds = np.diff(borders), np.diff(ends), np.searchsorted(borders[:-1], offsets)
    none = np.zeros(1, np.int64)
    return [CountTree.of_leaves(sizes[a:b], tokens[a:b]) if b > a else CountTree.of_leaves(none, none)
            for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def apply_edit(text: bytes, tree: CountTree, start: int, end: int, replacement: bytes, pieces: PieceCache) -> tuple[bytes, int]:
    """Change the text and its tree; returns the new text and how many bytes were encoded."""
    first, begin = tree.leaf_at(max(start - CONTEXT, 0))
    last, at = tree.leaf_at(end)
    stop = at + int(tree.sums[0, last + tree.leaves])
    changed = text[:start] + replacement + text[end:]
    shift = len(changed) - len(text)
    starts = None
    while stop < len(text):
        following = int(tree.sums[0, last + 1 + tree.leaves])
        region = np.frombuffer(changed[begin:stop + shift + max(following, 16)], np.uint8)
        region = _whole_characters(region)
        if following:
            starts = piece_starts(region, np.array([0, len(region)]))
            if stop + shift - begin in starts:
                break
        last, stop, starts = last + 1, stop + following, None
    size = stop + shift - begin
    region = _whole_characters(np.frombuffer(changed[begin:begin + size + 16], np.uint8))
    if starts is None:
        starts = piece_starts(region, np.array([0, len(region)]))
    tree.change(first, size, pieces.total(changed[begin:begin + size], [*starts[starts < size].tolist(), size]))
    for leaf in range(first + 1, last + 1):
        tree.change(leaf, 0, 0)
    return changed, len(region)


def _whole_characters(data: np.ndarray) -> np.ndarray:
    """Without a character that is cut off at the end."""
    for back in range(1, min(4, len(data)) + 1):
        byte = int(data[-back])
        if byte & 0xC0 != 0x80:
            need = 1 if byte < 0x80 else 2 if byte < 0xE0 else 3 if byte < 0xF0 else 4
            return data if need <= back else data[:-back]
    return data


def build_counts(spark: SparkSession, texts: DataFrame, vocabulary: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", leaf_bytes: int = LEAF_BYTES) -> DataFrame:
    """(id, tree) of every text; tree holds the sums of bytes and then of tokens."""
    shared = shared_vocabulary(spark, vocabulary)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _plain_pieces(shared.value)
        for batch in batches:
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                trees = [tree.sums.ravel().astype(np.int32) for tree in count_leaves(data, offsets, pieces, leaf_bytes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(trees)), pa.array(trees, pa.list_(pa.int32()))], names=["id", "tree"])

    narrow = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(build, "id long, tree array<int>").withColumnRenamed("id", id_column)


_EDITED = pa.schema([("id", pa.int64()), ("text", pa.string()), ("tree", pa.list_(pa.int32())), ("tokens_before", pa.int64()),
                     ("n_tokens", pa.int64()), ("n_edits", pa.int64()), ("encoded_bytes", pa.int64())])


def edit_texts(spark: SparkSession, texts: DataFrame, trees: DataFrame, edits: str = "edits", vocabulary: str | None = None,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Apply each text's edits, an array column of (start, end, replacement), to the text and its tree.

    Returns the id, the new text and tree, the tokens before and after, the number of
    edits and the bytes that were encoded for them.
    """
    shared = shared_vocabulary(spark, vocabulary)

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _plain_pieces(shared.value)
        for whole in batches:
            for first in range(0, whole.num_rows, 500):
                out, part = [], whole.slice(first, 500)
                sums, ends = part.column("tree").values.to_numpy(), part.column("tree").offsets.to_numpy()
                for k, row in enumerate(part.drop_columns("tree").to_pylist()):
                    said = row["text"] or ""
                    text, tree = said.encode(), CountTree(sums[ends[k]:ends[k + 1]].astype(np.int64).reshape(2, -1))
                    before, encoded, wanted = tree.tokens, 0, row["edits"] or []
                    # From the last to the first, so that earlier places stay as they are.
                    for edit in reversed(sorted(wanted, key=lambda x: (x["start"], x["end"]))):
                        start = len(said[:edit["start"]].encode())
                        end = start + len(said[edit["start"]:edit["end"]].encode())
                        text, size = apply_edit(text, tree, start, end, (edit["replacement"] or "").encode(), pieces)
                        encoded += size
                    out.append({"id": row["id"], "text": text.decode(), "tree": tree.sums.ravel(), "tokens_before": before,
                                "n_tokens": tree.tokens, "n_edits": len(wanted), "encoded_bytes": encoded})
                yield pa.RecordBatch.from_pylist(out, schema=_EDITED)

    rows = texts.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.col(edits).alias("edits"))
    joined = rows.join(trees.select(F.col(id_column).alias("id"), "tree"), "id")
    return joined.mapInArrow(change, "id long, text string, tree array<int>, tokens_before long, n_tokens long, n_edits long, "
                             "encoded_bytes long").withColumnsRenamed({"id": id_column, "text": text_column})
