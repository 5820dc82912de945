"""A range coder for token ids, mixing predictions of order 0 to 2.

Ids are cut into blocks that start from the same state, so that any block can
be read alone, and all blocks of a call advance together, one id a step, as
numpy arrays.  In a block, the id that last followed the previous two ids and
the one that last followed the previous id are predicted outright; every other
id is coded by its frequency in the group of blocks (order 0).  The shares of
the code range that the two predictions get adapt to how often they came true.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
_SLOT_BITS = 16  # order-0 frequencies add up to 2**16
_SHARE_BITS = 4  # the predictions and order 0 share 2**4 units
_TABLE = 1 << 8
_LOW = np.uint64((1 << 24) - 1)
_U = np.uint64


class CorruptBlock(ValueError):
    """A block's ids do not have the checksum that was written with it."""


class _Predictor:
    """The last id after each context of one and of two ids, for all blocks."""

    def __init__(self, blocks: int):
        self.rows = np.arange(blocks, dtype=np.int64) * _TABLE
        self.after_one = np.full(blocks * _TABLE, -1, np.int32)
        self.after_two = np.full(blocks * _TABLE, -1, np.int32)
        self.last = np.zeros(blocks, np.int64)
        self.before = np.zeros(blocks, np.int64)
        self.hits_one = np.zeros(blocks, np.int32)
        self.hits_two = np.zeros(blocks, np.int32)
        self.one_share = self.two_share = np.ones(blocks, np.int32)
        self.steps = 0

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Both predictions and the shares of the range they get."""
        self.at_one = self.rows + (self.last * 40503 >> 5 & _TABLE - 1)
        self.at_two = self.rows + (self.last * 40503 + self.before * 30011 >> 4 & _TABLE - 1)
        self.one, self.two = self.after_one[self.at_one], self.after_two[self.at_two]
        return self.one, self.two, self.one_share, self.two_share

    def learn(self, ids: np.ndarray) -> None:
        self.steps += 1
        if self.steps % 4 == 0:  # every fourth id is a fair sample of how often the predictions hold
            self.hits_one += ((ids == self.one) * 256 - self.hits_one) >> 2
            self.hits_two += ((ids == self.two) * 256 - self.hits_two) >> 2
            self.one_share, self.two_share = 1 + (self.hits_one >> 6), 1 + (self.hits_two >> 5)
        self.after_one[self.at_one] = ids
        self.after_two[self.at_two] = ids
        self.before, self.last = self.last, ids.astype(np.int64)


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct ids, their shares of 2**16 (each at least one), and the place of every id among them."""
    if ids.max() < 1 << 22:
        every = np.bincount(ids)
        values = np.flatnonzero(every)
        counts, place = every[values], (np.cumsum(every > 0, dtype=np.int32) - 1)[ids]
    else:
        values, place, counts = np.unique(ids, return_inverse=True, return_counts=True)
    total = 1 << _SLOT_BITS
    if len(values) > total:
        raise ValueError(f"a group of blocks may hold at most {total} different ids")
    shares = 1 + counts * (total - len(values)) // counts.sum()
    shares[np.argmax(shares)] += total - shares.sum()
    return values.astype(np.uint32), shares.astype(np.uint32), place.astype(np.int32)


def _interval(two_share, one_share, from_two, from_one, cumulated, share):
    """Start and width of an id's part of the range, in units of 2**-20."""
    rest = (1 << _SHARE_BITS) - two_share - one_share
    start = (two_share + one_share << _SLOT_BITS) + cumulated * rest
    width = share * rest
    one, two = np.flatnonzero(from_one), np.flatnonzero(from_two)
    start[one], width[one] = two_share[one] << _SLOT_BITS, one_share[one] << _SLOT_BITS
    start[two], width[two] = 0, two_share[two] << _SLOT_BITS
    return start.astype(np.uint64), width.astype(np.uint64)


def encode(ids: np.ndarray) -> dict[str, bytes | list[int] | int]:
    """A group of blocks: the frequency table, and each block's data and checksum."""
    ids = np.ascontiguousarray(ids, "<u4")
    count = len(ids)
    if not count:
        return {"count": 0, "values": b"", "shares": b"", "data": b"", "sizes": [], "checksums": []}
    values, shares, place = _frequencies(ids)
    blocks, steps = -(-count // BLOCK_IDS), min(count, BLOCK_IDS)
    checksums = [zlib.crc32(ids[i * BLOCK_IDS : (i + 1) * BLOCK_IDS].tobytes()) for i in range(blocks)]
    place = np.concatenate([place, np.zeros(blocks * BLOCK_IDS - count, np.int32)]).reshape(blocks, BLOCK_IDS).T
    place = np.ascontiguousarray(place[:steps])  # short of a block, all share the first id's place
    cumulated = (np.cumsum(shares) - shares).astype(np.int32)
    shares_of, names = shares.astype(np.int32), values.astype(np.int32)

    low, width = np.zeros(blocks, np.uint64), np.full(blocks, 1 << 48, np.uint64)
    digits = np.zeros((steps + 2, blocks), np.uint32)
    filled = np.zeros(blocks, np.int64)
    model = _Predictor(blocks)
    for step in range(steps):
        now = names[place[step]]
        one, two, one_share, two_share = model.predict()
        from_two = now == two
        start, part = _interval(two_share, one_share, from_two, now == one, cumulated[place[step]], shares_of[place[step]])
        unit = width >> _U(_SLOT_BITS + _SHARE_BITS)
        low += unit * start
        width = unit * part
        full = np.flatnonzero(width <= _LOW)
        if len(full):
            digits[filled[full], full] = low[full] >> _U(24)
            filled[full] += 1
            low[full] = (low[full] & _LOW) << _U(24)
            width[full] <<= _U(24)
        model.learn(now)
    digits[filled, np.arange(blocks)] = low >> _U(24)
    digits[filled + 1, np.arange(blocks)] = low & _LOW
    sizes = filled + 2
    for row in range(len(digits) - 1, 0, -1):  # carries
        digits[row - 1] += digits[row] >> 24
    kept = (np.arange(len(digits))[:, None] < sizes).T
    data = np.ascontiguousarray((digits.T & 0xFFFFFF)[kept].astype("<u4")).view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    return {
        "count": count, "values": values.astype("<u4").tobytes(), "shares": shares.astype("<u4").tobytes(),
        "data": data, "sizes": sizes.tolist(), "checksums": checksums,
    }


def decode(group: dict) -> np.ndarray:
    """The ids of a group; raises CorruptBlock where a checksum does not match."""
    count, sizes = group["count"], np.array(group["sizes"], np.int64)
    if not count:
        return np.zeros(0, np.uint32)
    values, shares = np.frombuffer(group["values"], "<u4").astype(np.int32), np.frombuffer(group["shares"], "<u4").astype(np.int32)
    cumulated = (np.cumsum(shares) - shares).astype(np.int32)
    slots = np.repeat(np.arange(len(values)), shares)
    blocks, steps = len(sizes), min(count, BLOCK_IDS)
    triples = np.frombuffer(group["data"], np.uint8).reshape(-1, 3).astype(np.uint64)
    stream = np.concatenate([triples[:, 0] | triples[:, 1] << _U(8) | triples[:, 2] << _U(16), np.zeros(2, np.uint64)])
    at = np.cumsum(sizes) - sizes
    code = stream[at] << _U(24) | stream[at + 1]
    at = at + 2
    width = np.full(blocks, 1 << 48, np.uint64)
    found = np.empty((steps, blocks), np.int32)
    model = _Predictor(blocks)
    for step in range(steps):
        one, two, one_share, two_share = model.predict()
        unit = width >> _U(_SLOT_BITS + _SHARE_BITS)
        # Exact: both numbers have at most 48 bits, and the quotient 20 (damaged data may give more).
        target = np.minimum(code.astype(np.float64) / unit.astype(np.float64), (1 << _SLOT_BITS + _SHARE_BITS) - 1).astype(np.int32)
        from_two = target < two_share << _SLOT_BITS
        taken = two_share + one_share
        from_one = target < taken << _SLOT_BITS
        rest = ((1 << _SHARE_BITS) - taken).astype(np.float64)
        slot = (np.maximum(target - (taken << _SLOT_BITS), 0) / rest).astype(np.int32)
        place = slots[slot]
        now = np.where(from_two, two, np.where(from_one, one, values[place])).astype(np.int32)
        start, part = _interval(two_share, one_share, from_two, from_one, cumulated[place], shares[place])
        code -= unit * start
        width = unit * part
        full = np.flatnonzero(width <= _LOW)
        if len(full):
            code[full] = code[full] << _U(24) | stream[np.minimum(at[full], len(stream) - 1)]
            at[full] += 1
            width[full] <<= _U(24)
        found[step] = now
        model.learn(now)
    ids = np.ascontiguousarray(found.T).astype("<u4").reshape(-1)[:count]
    for block, checksum in enumerate(group["checksums"]):
        if zlib.crc32(ids[block * BLOCK_IDS : (block + 1) * BLOCK_IDS].tobytes()) != checksum:
            raise CorruptBlock(f"block {block}")
    return ids
