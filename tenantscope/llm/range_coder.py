"""Adaptive range coder for token ids that codes many blocks in step.

The ids that last followed the same id and the same two ids (order 1 and 2) predict
the next one. What is coded is whether the prediction was right, with a probability
that depends on how often both were right before, and otherwise the id itself by its
frequency so far (order 0).

All blocks of a call advance by one id at a time as rows of numpy arrays, since a
block's ids can only be decoded one after the other. They share one model, which
starts empty and learns from all of them, so they are also decoded together.
Frequencies are counted anew whenever the number of steps has doubled.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 17
_CONTEXT_BITS = 18
_TOTAL_BITS = 20  # frequencies of all ids add up to 2**20
_RIGHT_BITS = 12
_TOTAL, _RIGHT, _WORD = np.uint64(_TOTAL_BITS), np.uint64(_RIGHT_BITS), np.uint64(32)
_LOW, _MASK = np.uint64(1 << 32), np.uint64((1 << 32) - 1)
_NOTHING = np.uint64(0)
# How often a prediction was right after it met the same id (0 to 3) or another one.
_TIMES_RIGHT = np.array([1, 2, 3, 3, 0])


class _Model:
    """Predictions and frequencies that all blocks share."""

    def __init__(self, width: int):
        self.tables = [np.zeros(1 << bits, np.int64) for bits in (MAX_BITS, _CONTEXT_BITS)]  # id * 4 + times right
        self.last, self.second = np.zeros((2, width), np.int64)
        self.counts = np.zeros(1 << MAX_BITS, np.int64)
        self.outcomes = np.zeros((16, 2), np.int64)
        self.history: list[tuple[np.ndarray, np.ndarray]] = []
        self._weigh()

    def _weigh(self) -> None:
        """Turn counts into frequencies; every id keeps at least one."""
        spare = (1 << _TOTAL_BITS) - (1 << MAX_BITS)
        sizes = 1 + self.counts * spare // max(int(self.counts.sum()), 1)
        sizes[-1] += (1 << _TOTAL_BITS) - sizes.sum()
        self.sizes, self.starts = sizes.astype(np.uint64), (np.cumsum(sizes) - sizes).astype(np.uint64)
        wrong, right = self.outcomes.T
        chance = ((right << _RIGHT_BITS) + 256) // (wrong + right + 1)
        self.chances = np.clip(chance, 1, (1 << _RIGHT_BITS) - 1).astype(np.uint64)

    def refresh(self, ids: np.ndarray) -> None:
        """Learn the frequencies of the ids since the last call."""
        self.counts += np.bincount(ids.ravel(), minlength=len(self.counts))
        context, right = map(np.concatenate, zip(*self.history))
        self.outcomes += np.bincount(context * 2 + right, minlength=32).reshape(16, 2)
        self.history = []
        self._weigh()

    def predict(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The predicted ids of the first ``width`` blocks, and the chances that they are right."""
        last = self.last[:width]
        self.places = last, (last * 0x3B + self.second[:width] * 0x9EB) & ((1 << _CONTEXT_BITS) - 1)
        first, second = self.known = [table.take(place, mode="clip") for table, place in zip(self.tables, self.places)]
        trust = second & 3
        self.context = (trust << 2) | (first & 3)
        return np.where(trust > 0, second, first) >> 2, self.chances.take(self.context, mode="clip")

    def learn(self, ids: np.ndarray, right: np.ndarray) -> None:
        self.history.append((self.context, right))
        marked = ids << 2
        for table, place, known in zip(self.tables, self.places, self.known):
            table[place] = marked + _TIMES_RIGHT.take(known ^ marked, mode="clip")
        self.second[:len(ids)] = self.last[:len(ids)]
        self.last[:len(ids)] = ids


def _lanes(lengths: list[int]) -> tuple[list[int], list[int]]:
    """The blocks from the longest to the shortest, and how many of them have an id at each step."""
    order = sorted(range(len(lengths)), key=lambda k: -lengths[k])
    counts = np.array([lengths[k] for k in order], np.int64)
    steps = np.arange(counts[0] if len(order) else 0)
    return order, np.searchsorted(-counts, -steps, "left").tolist()


def encode_blocks(blocks: list[np.ndarray]) -> list[bytes]:
    """Code blocks of ids with one model; ids must be from 0 to 2**17 - 1."""
    order, widths = _lanes([len(x) for x in blocks])
    if not widths:
        return [b""] * len(blocks)
    ids = np.zeros((len(order), len(widths)), np.int64)
    for lane, k in enumerate(order):
        ids[lane, :len(blocks[k])] = blocks[k]
    if ids.min() < 0 or ids.max() >> MAX_BITS:
        raise ValueError(f"token ids must be from 0 to {(1 << MAX_BITS) - 1}")
    ids = np.ascontiguousarray(ids.T)
    model, done = _Model(len(order)), 0
    room = len(widths) + 2
    out, place = np.zeros(len(order) * room, np.uint64), np.arange(len(order)) * room
    low, span = np.zeros(len(order), np.uint64), np.full(len(order), (1 << 64) - 1, np.uint64)
    for step, width in enumerate(widths):
        if step & (step - 1) == 0 and step:
            model.refresh(ids[done:step])
            done = step
        row, a, s = ids[step, :width], low[:width], span[:width]
        guess, chance = model.predict(width)
        right = guess == row
        cut = (s >> _RIGHT) * chance
        rest = (s - cut) >> _TOTAL
        up = np.where(right, _NOTHING, cut + rest * model.starts.take(row, mode="clip"))
        s[:] = np.where(right, cut, rest * model.sizes.take(row, mode="clip"))
        a += up
        over = np.flatnonzero(a < up)
        out[place[over] - 1] += np.uint64(1)
        ready = np.flatnonzero(s < _LOW)
        out[place[ready]] = a[ready] >> _WORD
        place[ready] += 1
        a[ready] <<= _WORD
        s[ready] <<= _WORD
        model.learn(row, right)
    # One more word is enough to name a number within the span; the decoder reads zeros after it.
    end = low + _MASK
    out[place[end < low] - 1] += np.uint64(1)
    out[place] = end >> _WORD
    out = out.reshape(-1, room)
    while (over := out >> _WORD).any():
        out &= _MASK
        out[:, :-1] += over[:, 1:]
    words, sizes = out.astype("<u4"), place + 1 - np.arange(len(order)) * room
    coded = [b""] * len(blocks)
    for lane, k in enumerate(order):
        coded[k] = words[lane, :sizes[lane]].tobytes() if len(blocks[k]) else b""
    return coded


def decode_blocks(coded: list[bytes], lengths: list[int]) -> list[np.ndarray]:
    """The ids of all blocks of one call of ``encode_blocks``, given how many each has."""
    order, widths = _lanes(lengths)
    if not widths:
        return [np.zeros(0, np.int32) for _ in coded]
    room = max(map(len, coded)) // 4 + 2
    words = np.zeros((len(order), room), np.uint64)
    for lane, k in enumerate(order):
        words[lane, :len(coded[k]) // 4] = np.frombuffer(coded[k], "<u4")
    code, span = (words[:, 0] << _WORD) | words[:, 1], np.full(len(order), (1 << 64) - 1, np.uint64)
    words, place = words.ravel(), np.arange(len(order)) * room + 2
    ids = np.zeros((len(widths), len(order)), np.int64)
    model, done = _Model(len(order)), 0
    every = np.arange(1 << MAX_BITS, dtype=np.int32)
    owners = np.repeat(every, model.sizes.astype(np.int64))
    for step, width in enumerate(widths):
        if step & (step - 1) == 0 and step:
            model.refresh(ids[done:step])
            owners, done = np.repeat(every, model.sizes.astype(np.int64)), step
        c, s = code[:width], span[:width]
        guess, chance = model.predict(width)
        cut = (s >> _RIGHT) * chance
        right = c < cut
        rest = (s - cut) >> _TOTAL
        row = np.where(right, guess, owners.take(((c - cut) // rest).astype(np.int64), mode="clip"))
        c -= np.where(right, _NOTHING, cut + rest * model.starts.take(row, mode="clip"))
        s[:] = np.where(right, cut, rest * model.sizes.take(row, mode="clip"))
        ready = np.flatnonzero(s < _LOW)
        c[ready] = (c[ready] << _WORD) | words.take(place[ready], mode="clip")
        place[ready] += 1
        s[ready] <<= _WORD
        model.learn(row, right)
        ids[step, :width] = row
    ids = np.ascontiguousarray(ids.T, np.int32)
    found = [np.zeros(0, np.int32)] * len(coded)
    for lane, k in enumerate(order):
        found[k] = ids[lane, :lengths[k]]
    return found
