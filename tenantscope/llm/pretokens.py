"""Splitting texts into the pieces that byte-level BPE never merges across.

The pieces are those of the pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
Character classes decide where they begin, so whole chunks of texts are split by a
few array operations. Most pieces repeat; ``PieceCache`` encodes each different piece
once, remembers a bounded number of them by their hashes, and looks up all pieces of a
chunk together.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain

import numpy as np
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from tenantscope.llm.text_arrays import span_hashes

_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
CACHE_BYTES = 64 << 20
_SLOT_IDS = 12  # room for ids, for each slot of the table
_SLOT_BYTES = 16 + 4 * _SLOT_IDS
MAX_SIZES = 100_000
_JOINED = 100  # words that the library gets as one text
_ASCII_LETTER = np.zeros(256, bool)
_ASCII_LETTER[[*range(65, 91), *range(97, 123)]] = True
# What may follow an apostrophe that begins a piece.
_SHORT_ENDINGS = "stmd"
_LONG_ENDINGS = ("re", "ve", "ll")


@cache
def _classes() -> np.ndarray:
    """The class of every code point, by the tokenizers library's own Unicode tables."""
    # Characters end with the third plane; those beyond are marks, for private use or not assigned.
    places = np.array([*range(0xD800), *range(0xE000, 0x40000)])
    points = "".join(map(chr, places))
    table = np.full(0x110000, _OTHER, np.uint8)
    for kind, pattern in ((_SPACE, r"\s+"), (_LETTER, r"\p{L}+"), (_NUMBER, r"\p{N}+")):
        inside = np.ones(len(points), bool)
        for _, (start, end) in Split(Regex(pattern), "removed").pre_tokenize_str(points):
            inside[start:end] = False
        table[places[inside]] = kind
    return table


def piece_starts(data: np.ndarray, offsets: np.ndarray, special: Iterable[bytes] = ()) -> np.ndarray:
    """Byte positions at which pieces begin. Occurrences of ``special`` are pieces of their own."""
    if not len(data):
        return np.zeros(0, np.int64)
    raw = data.tobytes()
    points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    place = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    size = len(points)
    edges, inner = [offsets], []
    for text in special:
        at = raw.find(text)
        while at >= 0:
            row = np.searchsorted(offsets, at, side="right")
            if at + len(text) <= offsets[row]:
                edges.append(np.array([at, at + len(text)]))
                inner.append(np.arange(at + 1, at + len(text)))
            at = raw.find(text, at + len(text) if at + len(text) <= offsets[row] else at + 1)
    edge = np.zeros(size + 1, bool)
    edge[np.searchsorted(place, np.concatenate(edges))] = True

    kind = np.full(size + 1, _SPACE, np.uint8)
    np.take(_classes(), points, out=kind[:size])
    gap = kind == _SPACE
    before, here = kind[:-2], kind[1:-1]
    start = np.ones(size, bool)
    # After white space, a word takes one blank along; the last of several spaces stands apart from the others.
    start[1:] = np.where(gap[:-2], np.where(gap[1:-1], ~gap[2:] & ~edge[2:], points[:-1] != 32), before != here)
    start |= edge[:-1]
    quotes = np.flatnonzero((points == 39) & start)
    if len(quotes):
        following = np.zeros(size + 2, np.uint32)
        following[:size] = points
        one, two = following[quotes + 1], following[np.minimum(quotes + 2, size)]
        last_edge = edge[np.minimum(quotes + 2, size)]
        length = np.where(np.isin(one, [ord(c) for c in _SHORT_ENDINGS]), 1, 0)
        for ending in _LONG_ENDINGS:
            length[(one == ord(ending[0])) & (two == ord(ending[1])) & ~last_edge] = 2
        length[edge[quotes + 1]] = 0
        quotes, length = quotes[length > 0], length[length > 0]
        start[quotes + 1] = False
        after = quotes + 1 + length
        start[after[after < size]] = True
    starts = place[:-1][start]
    if inner:
        starts = np.setdiff1d(starts, np.concatenate(inner), assume_unique=False)
    return starts


def run_places(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``first`` and have ``counts`` entries, end to end."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(first - ends + counts, counts) + np.arange(ends[-1] if len(ends) else 0)


class _Memory:
    """Ids of pieces in a table by the pieces' hashes. A piece has one slot and may replace another there."""

    def __init__(self, size: int):
        bits = max(size // _SLOT_BYTES, 2).bit_length() - 1
        self._shift, self._limit = np.uint64(64 - bits), 3 << bits >> 2
        self._keys = np.zeros(1 << bits, np.uint64)
        self._keys[0] = np.iinfo(np.uint64).max  # belongs to the last slot, so the first is empty too
        self._first, self._counts = np.zeros((2, 1 << bits), np.int32)
        self.ids = np.zeros(_SLOT_IDS << bits, np.int32)
        self._used = self._pieces = 0

    def __len__(self) -> int:
        return self._pieces

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each piece is known, and where its ids begin and how many there are."""
        slots = (hashes >> self._shift).astype(np.int64)
        known = self._keys[slots] == hashes
        return known, self._first[slots] * known, self._counts[slots] * known

    def add(self, hashes: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> bool:
        """Remember pieces with their ids end to end; False if there was no room for all."""
        ends = np.cumsum(counts)
        fits = min(int(np.searchsorted(ends, len(self.ids) - self._used, "right")), self._limit - self._pieces)
        size, slots = int(ends[fits - 1]) if fits else 0, (hashes[:fits] >> self._shift).astype(np.int64)
        self.ids[self._used:self._used + size] = ids[:size]
        # Of pieces that share a slot, the last one takes it.
        _, last = np.unique(slots[::-1], return_index=True)
        last = fits - 1 - last
        self._keys[slots[last]], self._counts[slots[last]] = hashes[last], counts[last]
        self._first[slots[last]] = self._used + ends[last] - counts[last]
        self._used, self._pieces = self._used + size, self._pieces + fits
        return fits == len(hashes)


class PieceCache:
    """Token ids of pieces, computed once for each different piece while it is remembered."""

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], special: dict[bytes, int]):
        self._encode = encode  # bytes and lengths of pieces to their ids end to end, and the number of ids of each
        self._special = special
        self._new, self._old = _Memory(CACHE_BYTES // 2), _Memory(CACHE_BYTES // 2)
        self._sizes: dict[bytes, int] = {}  # for small texts, where array operations cost more than they save

    def _missing(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces that are not in the newer memory, end to end, and the number of ids of each."""
        lengths = ends - starts
        ids, counts = self._encode(data[run_places(starts, lengths)], lengths)
        special = np.array([k for text in self._special for k in np.flatnonzero(lengths == len(text)).tolist()
                            if data[starts[k]:ends[k]].tobytes() == text], np.int64)
        if len(special):
            first = np.cumsum(counts) - counts
            first[special], counts[special] = len(ids) + np.arange(len(special)), 1
            ids = np.append(ids, np.array([self._special[data[starts[k]:ends[k]].tobytes()] for k in special], np.int32))
            ids = ids[run_places(first, counts)]
        return ids, counts

    def _find(self, data: np.ndarray, starts: np.ndarray):
        """Number of ids of each piece of a chunk, and what ``encode`` needs to put the ids together."""
        ends = np.append(starts[1:], len(data))
        hashes = span_hashes(data, starts, ends)
        memory = self._new
        known, first, counts = memory.find(hashes)
        others = np.flatnonzero(~known)
        if not len(others):
            return counts, memory.ids, first, others, None, None
        keys, one, which = np.unique(hashes[others], return_index=True, return_inverse=True)
        older, begin, sizes = self._old.find(keys)
        fresh = np.flatnonzero(~older)
        at = others[one[fresh]]
        ids, sizes[fresh] = self._missing(data, starts[at], ends[at])
        begin[fresh] = np.cumsum(sizes[fresh]) - sizes[fresh]
        # The ids of all these pieces end to end, from the older memory and from the encoder.
        total = np.cumsum(sizes) - sizes
        extra = np.empty(sizes.sum(), np.int32)
        extra[run_places(total[older], sizes[older])] = self._old.ids[run_places(begin[older], sizes[older])]
        extra[run_places(total[fresh], sizes[fresh])] = ids
        counts[others] = sizes[which]
        if not memory.add(keys, extra, sizes):
            self._old, self._new = memory, _Memory(CACHE_BYTES // 2)
        return counts, memory.ids, first, others, extra, total[which]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a chunk end to end, and where the ids of the texts begin and end."""
        starts = piece_starts(data, offsets, self._special)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        counts, known, first, others, extra, begin = self._find(data, starts)
        total = np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))
        tokens = np.take(known, run_places(first, counts), mode="clip")
        if len(others):
            tokens[run_places(total[others], counts[others])] = extra[run_places(begin, counts[others])]
        return tokens, total[np.searchsorted(starts, offsets)]

    def counts(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The number of tokens of each piece of a chunk, given where the pieces begin."""
        return self._find(data, starts)[0] if len(starts) else np.zeros(0, np.int64)

    def total(self, text: bytes, borders: list[int]) -> int:
        """The number of tokens between the first and the last of ``borders``, which lie between all pieces there."""
        if len(self._sizes) > MAX_SIZES:
            self._sizes.clear()
        pieces = [text[a:b] for a, b in zip(borders, borders[1:])]
        missing = list({piece for piece in pieces if piece not in self._sizes})
        if missing:
            ends = np.cumsum([len(piece) for piece in missing])
            _, counts = self._missing(np.frombuffer(b"".join(missing), np.uint8), np.append(0, ends[:-1]), ends)
            self._sizes.update(zip(missing, counts.tolist()))
        return sum(self._sizes[piece] for piece in pieces)


def library_pieces(definition: str, special: bool = True) -> PieceCache:
    """The tokenizers library behind a memory of pieces; without ``special``, special tokens are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
    model = json.loads(definition)
    if not special:
        model["added_tokens"] = []
    tokenizer = Tokenizer.from_str(json.dumps(model))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    added = {x.content.encode(): k for k, x in tokenizer.get_added_tokens_decoder().items()}
    sizes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
    for token, k in tokenizer.get_vocab().items():
        sizes[k] = len(token)  # vocabularies write each byte as one letter

    def encode(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Words that begin with a blank are split there again, so many go to the library as one text.
        starts = np.cumsum(lengths) - lengths
        joined = (data[starts] == 32) & _ASCII_LETTER[data[np.minimum(starts + 1, len(data) - 1)]] & (lengths > 1)
        words, others = np.flatnonzero(joined), np.flatnonzero(~joined)
        order = np.concatenate((words, others))
        text = data[run_places(starts[order], lengths[order])].tobytes()
        ends = np.cumsum(lengths[order])
        borders = np.concatenate(([0], ends[:len(words)][_JOINED - 1:-1:_JOINED], ends[len(words) - 1:])).tolist()
        if not len(words):
            borders = [0, *ends.tolist()]
        found = [x.ids for x in tokenizer.encode_batch_fast(
            [text[a:b].decode() for a, b in zip(borders, borders[1:])], add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        split = len(found) - len(others)
        size = sum(map(len, found[:split]))
        inside = np.searchsorted(np.cumsum(sizes[ids[:size]]), ends[:len(words)]) + 1
        counts, first = np.zeros((2, len(lengths)), np.int64)
        counts[order] = np.concatenate((np.diff(inside, prepend=0), [len(x) for x in found[split:]]))
        first[order] = np.cumsum(counts[order]) - counts[order]
        return ids[run_places(first, counts)], counts

    return PieceCache(encode, added)
