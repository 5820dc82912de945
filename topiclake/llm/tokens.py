"""Token ids of whole texts, encoding each distinct part once per process.

Texts are cut into parts, mostly single words and punctuation marks, at places
where the split patterns of the supported tokenizers start a new piece whatever
surrounds them.  No token reaches across such a place, so the ids of the parts,
put together, are the ids of the text.  Parts repeat; each Python worker keeps
the ids of those it has seen.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: With more parts than this, a process forgets those that the current texts lack; it only saves time.
MOST_CACHED_PARTS = 600_000

#: Parts encoded in one call; a mark that no part holds stands between them.
PARTS_PER_CALL = 200
_MARK = "\n\x01\n"

_OTHER, _LETTER, _DIGIT, _SIGN = range(4)
_KINDS = np.full(256, _OTHER, np.uint8)  # of ASCII characters; blanks and controls are "other"
_KINDS[0x21:0x7F] = _SIGN
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = _LETTER
_KINDS[0x30:0x3A] = _DIGIT


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file; the folder defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def part_starts(data: np.ndarray) -> np.ndarray:
    """True at each byte of UTF-8 text where a new part may start.

    These are changes between letters, digits and other signs (but not after
    an apostrophe, which can begin a piece such as 't), single spaces, and both
    ends of single line feeds.  Next to characters outside ASCII and Latin-1
    letters nothing is cut, which is always right.
    """
    kinds = _KINDS[data]
    before = np.zeros(len(data), np.uint8)  # the kind of the character that ends before each byte
    before[1:] = kinds[:-1]
    latin = np.flatnonzero(data[:-2] == 0xC3)  # U+00C0 to U+00FF: letters, but for two signs
    latin = latin[(data[latin + 1] != 0x97) & (data[latin + 1] != 0xB7)]
    before[latin + 2] = _LETTER
    starts = (kinds != before) & (kinds != _OTHER) & (before != _OTHER)
    starts[1:] &= data[:-1] != 0x27
    after = np.zeros(len(data), bool)  # whether a character other than a blank follows
    after[:-1] = (kinds[1:] != _OTHER) | (data[1:] == 0xC3)
    single = after & (before != _OTHER)
    starts |= single & (data == 0x20)
    feeds = np.flatnonzero(single & (data == 0x0A))
    starts[feeds] = starts[feeds + 1] = True
    return starts


class TextEncoder:
    """Texts to the ids of a tokenizers definition, without special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.mark = self._ids([_MARK])[0]
        self.known: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(one.ids, dtype="<u4") for one in found]

    def _learn(self, parts: list[str]) -> None:
        """Encode new parts, many in one call."""
        joinable, alone = [], []
        for part in parts:
            inner = part[1:] if part[0] == " " else part
            plain = inner and not inner[0].isspace() and not inner[-1].isspace() and "\x01" not in part
            (joinable if plain else alone).append(part)
        groups = [joinable[i : i + PARTS_PER_CALL] for i in range(0, len(joinable), PARTS_PER_CALL)]
        width, middle = len(self.mark), len(self.mark) // 2
        for group, ids in zip(groups, self._ids([_MARK.join([*group, ""]) for group in groups]), strict=True):
            stops = (np.flatnonzero(ids == self.mark[middle]) - middle).tolist()
            if len(stops) != len(group):  # the mark's id also stands for something else
                alone += group
                continue
            data, start = ids.tobytes(), 0
            for part, stop in zip(group, stops, strict=True):
                self.known[part] = data[4 * start : 4 * stop]
                start = stop + width
        self.known.update((part, ids.tobytes()) for part, ids in zip(alone, self._ids(alone), strict=True))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text, unsigned 32-bit; a null or empty text has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        if offsets[0] == offsets[-1]:
            return [np.zeros(0, "<u4")] * len(texts)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        starts = part_starts(data)
        starts[offsets[:-1][offsets[:-1] < len(data)]] = True
        bounds = np.append(np.flatnonzero(starts), len(data))
        parts = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        distinct = parts.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > MOST_CACHED_PARTS:
            self.known = {part: self.known[part] for part in distinct if part in self.known}
        self._learn([part for part in distinct if part not in self.known])

        ids = [self.known[part] for part in distinct]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = np.frombuffer(b"".join(ids), "<u4")
        codes = parts.indices.to_numpy()
        lengths = sizes[codes]
        stops = np.concatenate([[0], np.cumsum(lengths)])
        found = table[np.repeat((np.cumsum(sizes) - sizes)[codes] - stops[:-1], lengths) + np.arange(stops[-1])]
        cuts = stops[np.searchsorted(bounds, offsets)]
        return [found[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)]


_encoders: dict[int, TextEncoder] = {}


def process_encoder(definition: str) -> TextEncoder:
    """The encoder that all tasks of this Python process share.

    Import this module inside the task's function, so that the worker's own
    copy of the module, with what it has learnt, is used.
    """
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = TextEncoder(definition)
    return _encoders[key]
