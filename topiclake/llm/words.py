"""Words, lines and their hashes for Arrow batches of texts, computed with numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return.  Hashes are 64 bits wide and the same in
every process, so equal hashes from different tasks mean equal words (a false
match among a billion distinct words of one comparison is less likely than
one in ten).  Whole texts are read; a batch is worked through in slices of a
few megabytes, never splitting a text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)  # odd, so it has an inverse modulo 2**64
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: np.uint64, size: int) -> np.ndarray:
    steps = np.full(size, base, dtype=np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


class Texts:
    """One slice of texts as bytes; offsets[i]:offsets[i + 1] is text i."""

    _byte_values = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
    _blank = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
    _folded = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

    def __init__(self, texts: pa.Array, fold_case: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        data = data[offsets[0] : offsets[-1]] if len(offsets) else data[:0]
        self.data = self._folded[data] if fold_case else data
        self.offsets = offsets - offsets[0] if len(offsets) else np.zeros(1, np.int64)
        self._sums: np.ndarray | None = None
        self._unshift: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each byte position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text index of every word, in order."""
        inside = ~self._blank[self.data]
        if not inside.any():
            none = np.zeros(0, np.int64)
            return none, none, none
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(inside))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, self.text_of(starts)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range."""
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(self._byte_values[self.data] * _powers(_MULTIPLIER, len(self.data)), out=self._sums[1:])
            self._unshift = _powers(_INVERSE, len(self.data) + 1)
        spans = (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        return mix(spans + (ends - starts).astype(np.uint64))

    def count_before(self, marks: np.ndarray) -> np.ndarray:
        """Running count of true marks; the count in a:b is result[b] - result[a]."""
        sums = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=sums[1:])
        return sums


def slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``most_bytes`` of text, or one longer text each."""
    lengths = pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    start, size = 0, 0
    for row, length in enumerate(lengths):
        if size and size + length > most_bytes:
            yield start, row
            start, size = row, 0
        size += int(length)
    if start < len(texts):
        yield start, len(texts)


@dataclass
class ShingleSets:
    """The sorted distinct shingle hashes of text i are values[bounds[i]:bounds[i + 1]]."""

    values: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def of(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Distinct runs of ``width`` words of each text, A-Z read as a-z.

    A text with fewer words has its whole word sequence as its one shingle;
    a text without words, or a null, has none.
    """
    read = Texts(texts, fold_case=True)
    starts, ends, owner = read.words()
    words = read.hashes(starts, ends)
    counts = np.bincount(owner, minlength=len(read)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(counts)])
    taken = np.minimum(counts, width)
    # Position i starts a shingle if its text has width words from i on, or if it is the text's first word.
    position = np.arange(len(words)) - first[owner] if len(words) else np.zeros(0, np.int64)
    starts_one = (position == 0) | (position + width <= counts[owner]) if len(words) else np.zeros(0, bool)
    at = np.flatnonzero(starts_one)
    length = taken[owner[at]] if len(at) else np.zeros(0, np.int64)
    value = length.astype(np.uint64)
    for step in range(width):
        use = length > step
        value[use] = mix(value[use] * _MULTIPLIER + words[at[use] + step])
    per_text = np.bincount(owner[at], minlength=len(read)) if len(at) else np.zeros(len(read), np.int64)
    ends_at = np.concatenate([[0], np.cumsum(per_text)])
    kept: list[np.ndarray] = []
    bounds = np.zeros(len(read) + 1, np.int64)
    for index in range(len(read)):
        own = np.sort(value[ends_at[index] : ends_at[index + 1]])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        kept.append(own)
        bounds[index + 1] = bounds[index] + len(own)
    return ShingleSets(np.concatenate(kept) if kept else np.zeros(0, np.uint64), bounds)
