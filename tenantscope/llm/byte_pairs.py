"""Byte-pair encoding and decoding of texts with a public vocabulary file.

Encoding tries the longest token first at every place. An Aho-Corasick automaton
gives all tokens that a piece holds. Two tokens may stand side by side only if
merging by rank would leave the boundary between them, which a table remembers for
every pair asked about. Where a token fits no neighbour, the next shorter one is
tried; a place that no token leads on from is never tried again, so each place
costs a bounded number of steps and the result is exactly that of the merges.

Decoding looks each id's bytes up in one table of offsets.

Null texts count as empty and have no tokens. Repeated rows are encoded each. Only
the named columns are read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantscope.llm import text_arrays
from tenantscope.llm.pretokens import PieceCache
from tenantscope.sources.tables import read_parquet_table

VOCABULARY = "byte_bpe_50k.json"
MAX_PAIRS = 300_000  # pairs of tokens that are remembered
_NEVER = 1 << 60


def vocabulary_path(name: str = VOCABULARY) -> str:
    """The file ``name`` in the folder of tokenizers that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[str, int]:
    """Vocabulary files write bytes as letters: printable ones as themselves, the rest from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(rest)}


def _vocabulary(model: dict) -> tuple[dict[str, int], dict[bytes, int], Callable[[str], str]]:
    """Ids of the tokens, written as Latin-1 strings, and of the special ones, and what writes a token so."""
    letters = _byte_letters()
    spell = lambda token: "".join(chr(letters[c]) for c in token)
    ids = {spell(token): k for token, k in model["model"]["vocab"].items() if all(c in letters for c in token)}
    special = {x["content"].encode(): x["id"] for x in model["added_tokens"]}
    for text in special:
        ids.pop(text.decode("latin-1"), None)
    return ids, special, spell


class TokenTexts:
    """The bytes of all tokens end to end, with a table of offsets by id."""

    def __init__(self, ids: dict[str, int], special: dict[bytes, int]):
        spelled = {token: text.encode("latin-1") for text, token in ids.items()}
        spelled |= {token: text for text, token in special.items()}
        table = [spelled.get(token, b"") for token in range(max(spelled) + 1)]
        self._offsets = np.concatenate(([0], np.cumsum([len(x) for x in table])))
        self._bytes = np.frombuffer(b"".join(table), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids end to end, and the n + 1 offsets into them. Unknown ids have no bytes."""
        ids = np.where((ids >= 0) & (ids < len(self._offsets) - 1), ids, -1)
        lengths = np.where(ids >= 0, self._offsets[ids + 1] - self._offsets[ids], 0)
        total = np.concatenate(([0], np.cumsum(lengths)))
        return self._bytes[np.repeat(self._offsets[ids] - total[:-1], lengths) + np.arange(total[-1])], total

    def texts(self, ids: np.ndarray, borders: np.ndarray) -> list[str]:
        """The text between every two neighbouring ``borders``; bytes that are no UTF-8 become U+FFFD."""
        data, ends = self.decode(ids)
        raw, ends = data.tobytes(), ends[borders].tolist()
        return [raw[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:])]


class BytePairs(TokenTexts):
    """A vocabulary with its merges; pieces are bytes written as Latin-1 strings."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        ids, self.special, spell = _vocabulary(model)
        super().__init__(ids, self.special)
        self._made: dict[tuple[int, int], int] = {}  # rank of the merge of two tokens
        self._parts: dict[int, tuple[int, int, int]] = {}  # how a token came about: rank, left, right
        for rank, (left, right) in enumerate(model["model"]["merges"]):
            left, right = spell(left), spell(right)
            pair = ids[left], ids[right]
            self._made[pair] = rank
            self._parts.setdefault(ids[left + right], (rank, *pair))
        self._automaton = ahocorasick.Automaton()
        for text, token in ids.items():
            self._automaton.add_word(text, (len(text), token))
        self._automaton.make_automaton()
        self._ids = ids
        self._fits: dict[int, bool] = {}
        self._edges: tuple[dict[int, list], dict[int, list]] = ({}, {})

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that end at a boundary on the way to ``token``, and the rank at which each is merged on."""
        known = self._edges[side].get(token)
        if known is None:
            known, until, part = [], _NEVER, token
            while True:
                known.append((part, until))
                if part not in self._parts:
                    break
                until, *halves = self._parts[part]
                part = halves[side]
            known.reverse()
            self._edges[side][token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether merging by rank keeps the boundary between two neighbouring tokens."""
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            ends, begins = self._edge(left, 1), self._edge(right, 0)
            i = j = 0
            known = True
            while True:
                (a, until_a), (b, until_b) = ends[i], begins[j]
                rank = self._made.get((a, b), _NEVER)
                # Of equal merges the leftmost comes first.
                if rank < until_a and rank <= until_b and rank < _NEVER:
                    known = False
                    break
                if until_a == until_b == _NEVER:
                    break
                if until_a <= until_b:
                    i += 1
                else:
                    j += 1
            if len(self._fits) >= MAX_PAIRS:
                self._fits.clear()
            self._fits[pair] = known
        return known

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece."""
        whole = self._ids.get(piece)
        if whole is not None:
            return [whole]
        size = len(piece)
        at: list[list[tuple[int, int]]] = [[] for _ in range(size)]
        for end, found in self._automaton.iter(piece):
            at[end + 1 - found[0]].append(found)  # by end, so the longest comes last
        dead = bytearray(size + 1)
        tokens: list[int] = []
        tried = [len(at[0])]  # for each token so far and the next: how many at its place are left to try
        places = [0]
        while places[-1] < size:
            place, k = places[-1], tried[-1] - 1
            last = tokens[-1] if tokens else None
            while k >= 0:
                length, token = at[place][k]
                if not dead[place + length] and (last is None or self.fits(last, token)):
                    break
                k -= 1
            if k >= 0:
                tried[-1] = k
                tokens.append(token)
                places.append(place + length)
                tried.append(len(at[place + length]) if place + length < size else 0)
            else:
                dead[place] = 1
                places.pop()
                tried.pop()
                tokens.pop()
        return tokens

    def encode_pieces(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces end to end, and the number of each piece's tokens; pieces are given end to end."""
        text, ends = data.tobytes().decode("latin-1"), np.cumsum(lengths).tolist()
        found = [self.encode_piece(text[a:b]) for a, b in zip([0, *ends], ends)]
        return np.fromiter(chain.from_iterable(found), np.int32), np.array([len(x) for x in found], np.int64)


@lru_cache(maxsize=2)
def loaded_vocabulary(definition: str) -> tuple[BytePairs, PieceCache]:
    """One vocabulary for all tasks of a Python worker."""
    pairs = BytePairs(definition)
    return pairs, PieceCache(pairs.encode_pieces, pairs.special)


@lru_cache(maxsize=2)
def _token_texts(definition: str) -> TokenTexts:
    ids, special, _ = _vocabulary(json.loads(definition))
    return TokenTexts(ids, special)


def shared_vocabulary(spark: SparkSession, path: str | None):
    """The text of a vocabulary file, sent to the executors; its size is fixed."""
    with open(path or vocabulary_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode_texts(spark: SparkSession, texts: DataFrame, path: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text", decoded: bool = False) -> DataFrame:
    """(id, ids) of every text. Special tokens written out in a text become their ids.

    With ``decoded``, a column of that name holds what the ids decode to. Both come from one pass, so a task
    needs no second Python process with a vocabulary of its own.
    """
    shared = shared_vocabulary(spark, path)

    def encode(batches):
        pairs, pieces = loaded_vocabulary(shared.value)
        for batch in batches:
            for row, data, offsets in text_arrays.chunks(batch.column("text")):
                ids, ends = pieces.encode(data, offsets)
                columns = {"id": batch.column("id").slice(row, len(offsets) - 1),
                           "ids": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids))}
                if decoded:
                    columns["decoded"] = pa.array(pairs.texts(ids, ends), pa.string())
                yield pa.RecordBatch.from_pydict(columns)

    narrow = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    schema = f"id {narrow.schema['id'].dataType.simpleString()}, ids array<int>" + ", decoded string" * decoded
    return narrow.mapInArrow(encode, schema).withColumnRenamed("id", id_column)


def decode_tokens(spark: SparkSession, tokens: DataFrame, path: str | None = None, ids_column: str = "ids",
                  text_column: str = "decoded") -> DataFrame:
    """Add the text of every list of ids. Bytes that are no UTF-8 become U+FFFD; a null list gives an empty text."""
    shared = shared_vocabulary(spark, path)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        table = _token_texts(shared.value)
        out = []
        for start in range(0, len(lists), 500):
            part = lists.slice(start, 500)
            counts = pc.fill_null(pc.list_value_length(part), 0).to_numpy()
            out += table.texts(part.flatten().to_numpy(zero_copy_only=False), np.concatenate(([0], np.cumsum(counts))))
        return pa.array(out, pa.string())

    return tokens.withColumn(text_column, decode(ids_column))


def token_digests(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: number of tokens, and digests of the ids and of the decoded text."""
    return encode_texts(spark, read_parquet_table(spark, source_dir, "documents"), path, decoded=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
