"""Toxicity by compression distance: text is toxic where a dictionary of toxic
text compresses it much better than one of ordinary text.

A window is one word with its surrounding blanks.  Two zstandard dictionaries
are made from a bounded sample of labelled documents: one trained on ordinary
text, one of the words that toxic documents have much more often than ordinary
ones (a dictionary trained on plain toxic text would mostly hold what both kinds
share).  A few ordinary documents that quote such words change nothing, as rates
are compared.  A window counts as toxic if the toxic dictionary explains it about
as well as its own words and the ordinary one does not.  Both limits, and the
probability that goes with each number of toxic windows, are calibrated on the
sample.  The detector is fitted in one task on the sample, not in the driver.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclake.llm.words import slices

#: Most documents of either label that are read to fit the detector.
MOST_TOXIC, MOST_ORDINARY = 2_000, 6_000

#: Windows that may be known to one process before it starts anew; saves time only.
MOST_KNOWN = 1_000_000

#: How much higher a word's share of toxic documents must be than its share of ordinary ones.
LEAST_RATIO = 10.0

_LEVEL = 9
_TAIL = bytes(12)  # zstandard looks for no match that starts in a window's last bytes
_EDGES = " .,;:!?\"'()"


def _windows(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct lower-case words, the code of each word, and each text's bounds in the codes."""
    lists = pc.ascii_split_whitespace(pc.utf8_lower(texts.cast(pa.large_string()).fill_null("")))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    return coded.dictionary.to_pylist(), coded.indices.to_numpy(), bounds - bounds[0]


@dataclass
class Detector:
    ordinary: bytes = b""
    toxic: bytes = b""
    most_bytes: int = 0
    least_gain: int = 1
    #: Probability that a document is toxic, by the class of its number of toxic windows.
    chances: list[float] = field(default_factory=lambda: [0.0])

    def __post_init__(self) -> None:
        self._known: dict[str, bool] = {}
        self._compressors: tuple | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_known": {}, "_compressors": None}

    def fields(self) -> dict:
        """What the detector is made from again."""
        return {name: getattr(self, name) for name in ("ordinary", "toxic", "most_bytes", "least_gain", "chances")}

    def lengths(self, word: str) -> tuple[int, int]:
        """Bytes that the toxic and the ordinary dictionary need for the word."""
        if self._compressors is None:
            made = []
            for content in (self.toxic, self.ordinary):
                entry = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                entry.precompute_compress(level=_LEVEL)
                made.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=entry, write_content_size=False, write_dict_id=False))
            self._compressors = tuple(made)
        window = f"  {word}  ".encode() + _TAIL
        return tuple(len(compressor.compress(window)) for compressor in self._compressors)

    def is_toxic(self, word: str) -> bool:
        known = self._known.get(word)
        if known is None:
            plain = word.strip(_EDGES)
            by_toxic, by_ordinary = self.lengths(plain) if plain and self.toxic else (math.inf, 0)
            known = self._known[word] = by_toxic <= self.most_bytes and by_ordinary - by_toxic >= self.least_gain
        return known

    def count(self, texts: pa.Array) -> np.ndarray:
        """Toxic windows of each text."""
        if len(self._known) > MOST_KNOWN:
            self._known.clear()
        words, codes, bounds = _windows(texts)
        toxic = np.fromiter(map(self.is_toxic, words), bool, len(words))
        sums = np.concatenate([[0], np.cumsum(toxic[codes])])
        return sums[bounds[1:]] - sums[bounds[:-1]]

    def score(self, counts: np.ndarray) -> np.ndarray:
        return np.array(self.chances)[np.minimum(_classes(counts), len(self.chances) - 1)]


def _classes(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, 3-4, 5-8, 9-16, ... windows"""
    return np.ceil(np.log2(np.maximum(counts, 0.5))).astype(np.int64) + 1


def _without_copies(texts: list[str]) -> list[str]:
    """The texts without later ones that share a passage with an earlier one: what copies repeat is not typical.

    Passages are told by the four smallest hashes of a text's runs of three words.
    """
    known: set[int] = set()
    kept = []
    for text in texts:
        words = text.lower().split()
        marks = sorted({zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))})[:4]
        if known.isdisjoint(marks):
            kept.append(text)
        known.update(marks)
    return kept


def fit(toxic: list[str], ordinary: list[str]) -> Detector:
    """A detector from texts of either kind; without toxic ones it finds nothing.

    Three of four texts make the dictionaries, the rest the probabilities.
    """
    toxic, ordinary = _without_copies(toxic), _without_copies(ordinary)
    part = lambda texts, rest: [text for i, text in enumerate(texts) if (i % 4 == 3) == rest]
    words = lambda text: {word.strip(_EDGES) for word in text.lower().split()} - {""}
    often, usual = (Counter(word for text in texts for word in words(text)) for texts in (part(toxic, False), ordinary))
    least = max(3, len(toxic) // 50)
    sizes = len(part(toxic, False)) + 1, len(ordinary) + 1
    telling = lambda word: (often[word] + 0.5) / sizes[0] >= LEAST_RATIO * (usual[word] + 0.5) / sizes[1]
    own = sorted((word for word, count in often.items() if count >= least and telling(word)), key=lambda word: (often[word], word))
    if not own or not ordinary:
        return Detector()
    samples = [f"  {'  '.join(text.lower().split())}  ".encode() for text in part(ordinary, False)]
    try:
        common = zstandard.train_dictionary(1 << 14, samples, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        common = b"".join(samples)[: 1 << 14]
    detector = Detector(common, f"  {'  '.join(own)}  ".encode())
    lengths = np.array([detector.lengths(word) for word in own])
    detector.most_bytes = int(np.quantile(lengths[:, 0], 0.95))
    detector.least_gain = max(1, int(np.median(lengths[:, 1] - lengths[:, 0])) // 2)

    found = {kind: _classes(detector.count(pa.array(texts, pa.string()))) for kind, texts in (("t", part(toxic, True)), ("o", part(ordinary, True))) if texts}
    top = max((int(classes.max()) for classes in found.values()), default=0)
    count = lambda kind: np.bincount(found.get(kind, np.zeros(0, np.int64)), minlength=top + 1)
    # Every class starts with a share of one document: toxic from two windows on, ordinary below.
    prior = np.where(np.arange(top + 1) >= 2, 0.9, 0.05)
    chances = (count("t") + prior) / (count("t") + count("o") + 1)
    detector.chances = np.maximum.accumulate(chances).tolist()
    return detector


def fit_on_labels(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Detector:
    """Fit on the documents that ``labels`` (id, toxic) marks 1 or 0.

    At most MOST_TOXIC and MOST_ORDINARY of them, drawn by a hash of the id.
    """
    order, drawn = F.xxhash64(F.col(id_column)), None
    for label, most in ((1, MOST_TOXIC), (0, MOST_ORDINARY)):
        own = labels.where(F.col("toxic") == label).select(id_column, F.col("toxic").cast("int").alias("label")).orderBy(order, id_column).limit(most)
        drawn = own if drawn is None else drawn.union(own)
    texts = documents.select(id_column, F.col(text_column).cast("string").alias("text")).join(F.broadcast(drawn), id_column)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True)), key=lambda row: row[0])
        made = fit(*([text for _, text, own in rows if own == label and text] for label in (1, 0)))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(made.fields())], pa.binary())], ["fields"])

    fields = texts.select(id_column, "text", "label").repartition(1).mapInArrow(learn, "fields binary").first()
    return Detector(**pickle.loads(fields[0])) if fields else Detector()


def score_documents(documents: DataFrame, detector: Detector, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, toxic_windows, score) of every whole text; a null text scores as an empty one."""
    kind = documents.schema[id_column].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in slices(batch.column(1), 1 << 22):
                counts = detector.count(batch.column(1).slice(start, stop - start))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(counts, pa.int64()), pa.array(detector.score(counts))],
                    ["id", "toxic_windows", "score"],
                )

    scored = documents.select(id_column, documents[text_column].cast("string")).mapInArrow(read, f"id {kind}, toxic_windows bigint, score double")
    return scored.withColumnRenamed("id", id_column)


def keep_clean(documents: DataFrame, detector: Detector, most: float, text_column: str = "text") -> DataFrame:
    """The rows, with all their columns, whose text scores below ``most``."""
    at = documents.columns.index(text_column)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).cast(pa.string())
            for start, stop in slices(texts, 1 << 22):
                clean = detector.score(detector.count(texts.slice(start, stop - start))) < most
                yield batch.slice(start, stop - start).filter(pa.array(clean))

    return documents.mapInArrow(read, documents.schema)
