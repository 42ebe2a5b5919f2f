"""Lossless compression of token ids with an adaptive range coder in numpy.

Ids are coded in blocks that can be decoded on their own. A block is cut into lanes
that advance together, one id per lane and step, and learn from each other: after
every step the ids of all lanes enter one model. The model predicts an id from the
last two ids, another from the last one, and counts how often each id occurs. How far
the two predictions are trusted depends on how often they were right before; their
shares and the counts form one interval, which drives the arithmetic coding.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 1 << 20
_LANES = 8192
_MARK = b"TIRC"
_HEADER = "<4sIIIII"  # mark, ids, vocabulary, lanes, bytes, CRC-32 of the ids
_COUNT_STEP = 3
_COUNT_EVERY = 4  # steps after which new counts take effect, once there are some
_U = np.uint64
_BOTTOM, _TOP, _HALF_WORD = _U(1 << 40), _U(1 << 48), _U(16)
_PAIR_BITS = 18


class _Model:
    """What the lanes of a block have learned so far."""

    def __init__(self, vocabulary: int, lanes: int):
        self.counts = np.ones(vocabulary, np.int64)
        self.count_ends = np.cumsum(self.counts)
        self.new: list[np.ndarray] = []
        self.turn = 0
        self.after_one = np.zeros(vocabulary + 1, np.int32)  # id * 4 + times right, at most 3
        self.after_two = np.zeros(1 << _PAIR_BITS, np.int32)
        self.trust = np.ones((3, 32), np.int64)  # times each guess, or neither, was right
        self.trust[2] = 4
        self.last = np.full(lanes, vocabulary)
        self.pair = np.zeros(lanes, np.int64)

    def predict(self, lanes: int) -> None:
        """Set the predictions and intervals of the next id of the first `lanes` lanes."""
        self.last, self.pair = self.last[:lanes], self.pair[:lanes]
        two, one = self.after_two[self.pair], self.after_one[self.last]
        self.by_two, self.by_one = two >> 2, one >> 2
        self.right_two, self.right_one = two & 3, one & 3
        self.context = (self.right_two << 3 | self.right_one << 1 | (self.by_two == self.by_one)).astype(np.int64)
        self.ends = np.cumsum(self.trust, axis=0)
        self.total = self.ends[2][self.context]

    def share(self, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, size and total of the interval for the guess that is right."""
        self.place = kind * 32 + self.context
        size = self.trust.ravel()[self.place]
        return self.ends.ravel()[self.place] - size, size, self.total

    def learn(self, ids: np.ndarray) -> None:
        self.trust += np.bincount(self.place, minlength=96).reshape(3, 32)
        while (large := self.trust.sum(axis=0) > 1 << 14).any():
            self.trust[:, large] = (self.trust[:, large] + 1) >> 1
        self.new.append(ids)
        self.turn += 1
        if self.turn <= _COUNT_EVERY or self.turn % _COUNT_EVERY == 0:
            self.counts += np.bincount(np.concatenate(self.new), minlength=len(self.counts)) * _COUNT_STEP
            self.count_ends = np.cumsum(self.counts)
            self.new.clear()
        ids_now = ids.astype(np.int32)
        for table, place, guess, right in (
            (self.after_two, self.pair, self.by_two, self.right_two),
            (self.after_one, self.last, self.by_one, self.right_one),
        ):
            table[place] = ids_now * 4 + np.minimum(right + 1, 3) * (guess == ids_now)
        self.pair = ((self.last * 0x9E3779B1 + ids * 0x85EBCA6B) >> 7) & ((1 << _PAIR_BITS) - 1)
        self.last = ids


def _narrow(low, width, begin, size, total):
    """The part of each interval that belongs to `size` of `total` shares from `begin` on."""
    share = width // total.astype(_U)
    return low + share * begin.astype(_U), share * size.astype(_U)


def _open_lanes(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose first 16 bits are settled, or whose interval is too narrow to go on,
    and which of these are settled."""
    settled = (low ^ (low + width)) < _TOP
    lanes = np.flatnonzero(settled | (width < _BOTTOM))
    return lanes, settled[lanes]


def _shift(low: np.ndarray, width: np.ndarray, settled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Drop the first 16 bits. An interval that still spans two values of them is cut
    at the border, so that no later carry can reach what is written."""
    to_border = (~low + _U(1)) & (_BOTTOM - _U(1))
    return low << _HALF_WORD, np.where(settled, width, to_border) << _HALF_WORD


def _steps(count: int, lanes: int) -> list[int]:
    """How many lanes take part in each step; lane 0 is the longest."""
    full, rest = divmod(count, lanes)
    return [lanes] * full + [rest] * (rest > 0)


def _encode_block(ids: np.ndarray) -> bytes:
    vocabulary, lanes = int(ids.max()) + 1, max(1, min(_LANES, len(ids) // 64))
    steps = _steps(len(ids), lanes)
    lengths = len(steps) - (np.arange(lanes) >= steps[-1])
    by_step = np.zeros((lanes, len(steps)), np.int64)
    by_step[np.arange(len(steps)) < lengths[:, None]] = ids
    by_step = np.ascontiguousarray(by_step.T)
    model = _Model(vocabulary, lanes)
    low, width = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U)
    words, used = np.zeros((lanes, 4 * len(steps) + 4), np.uint16), np.zeros(lanes, np.int64)
    for step, active in enumerate(steps):
        model.predict(active)
        now = by_step[step, :active]
        kind = np.where(now == model.by_two, 0, np.where(now == model.by_one, 1, 2))
        at, span = _narrow(low[:active], width[:active], *model.share(kind))
        other = np.flatnonzero(kind == 2)
        size = model.counts[now[other]]
        at[other], span[other] = _narrow(
            at[other], span[other], model.count_ends[now[other]] - size, size, model.count_ends[-1:]
        )
        low[:active], width[:active] = at, span
        lane, settled = _open_lanes(at, span)
        while len(lane):
            own = low[lane]
            words[lane, used[lane]] = own >> _U(48)
            used[lane] += 1
            low[lane], width[lane] = own, wide = _shift(own, width[lane], settled)
            again, settled = _open_lanes(own, wide)
            lane = lane[again]
        model.learn(now)
    final = low + _U((1 << 32) - 1)
    every = np.arange(lanes)
    for shift in (48, 32):
        words[every, used] = (final >> _U(shift)) & _U(0xFFFF)
        used += 1
    body = used.astype("<u2").tobytes() + words[np.arange(words.shape[1]) < used[:, None]].astype("<u2").tobytes()
    check = zlib.crc32(ids.astype("<u4").tobytes())
    return struct.pack(_HEADER, _MARK, len(ids), vocabulary, lanes, len(body), check) + body


def _decode_block(count: int, vocabulary: int, lanes: int, body: bytes) -> np.ndarray:
    used = np.frombuffer(body, "<u2", lanes).astype(np.int64)
    words = np.concatenate([np.frombuffer(body, "<u2", offset=2 * lanes), np.zeros(4, np.uint16)]).astype(_U)
    next_word, stop = np.cumsum(used) - used, np.cumsum(used)

    def take(lane):
        found = np.where(next_word[lane] < stop[lane], words[np.minimum(next_word[lane], len(words) - 1)], _U(0))
        next_word[lane] += 1
        return found

    steps = _steps(count, lanes)
    model = _Model(vocabulary, lanes)
    low, width, code = np.zeros(lanes, _U), np.full(lanes, (1 << 64) - 1, _U), np.zeros(lanes, _U)
    for _ in range(4):
        code = code << _HALF_WORD | take(np.arange(lanes))
    found = np.zeros((len(steps), lanes), np.int64)
    for step, active in enumerate(steps):
        model.predict(active)
        at, span = low[:active], width[:active]
        first, second, total = model.ends[0][model.context], model.ends[1][model.context], model.total
        place = np.minimum(((code[:active] - at) // (span // total.astype(_U))).astype(np.int64), total - 1)
        kind = (place >= first).astype(np.int64) + (place >= second)
        at, span = _narrow(at, span, *model.share(kind))
        now = np.where(kind == 0, model.by_two, model.by_one).astype(np.int64)
        other = np.flatnonzero(kind == 2)
        total = model.count_ends[-1:]
        place = ((code[other] - at[other]) // (span[other] // total.astype(_U))).astype(np.int64)
        now[other] = np.searchsorted(model.count_ends, np.minimum(place, total - 1), "right")
        size = model.counts[now[other]]
        at[other], span[other] = _narrow(at[other], span[other], model.count_ends[now[other]] - size, size, total)
        low[:active], width[:active] = at, span
        lane, settled = _open_lanes(at, span)
        while len(lane):
            code[lane] = code[lane] << _HALF_WORD | take(lane)
            low[lane], width[lane] = own, wide = _shift(low[lane], width[lane], settled)
            again, settled = _open_lanes(own, wide)
            lane = lane[again]
        model.learn(now)
        found[step, :active] = now
    lengths = len(steps) - (np.arange(lanes) >= steps[-1])
    return found.T[np.arange(len(steps)) < lengths[:, None]]


def encode_ids(ids: np.ndarray) -> bytes:
    """Compress ids below 2^20; an empty array gives no bytes."""
    return b"".join(_encode_block(ids[at : at + BLOCK_IDS].astype(np.int64)) for at in range(0, len(ids), BLOCK_IDS))


def decode_ids(data: bytes) -> np.ndarray:
    """The ids behind `encode_ids`. Raises ValueError if a block is damaged."""
    found, at = [np.zeros(0, np.uint32)], 0
    while at < len(data):
        if len(data) - at < struct.calcsize(_HEADER):
            raise ValueError("a block header is cut off")
        mark, count, vocabulary, lanes, size, check = struct.unpack_from(_HEADER, data, at)
        at += struct.calcsize(_HEADER)
        if mark != _MARK or at + size > len(data):
            raise ValueError("not a whole block of token ids")
        ids = _decode_block(count, vocabulary, lanes, data[at : at + size]).astype("<u4")
        if zlib.crc32(ids.tobytes()) != check:
            raise ValueError("a block of token ids is damaged")
        found.append(ids)
        at += size
    return np.concatenate(found)
