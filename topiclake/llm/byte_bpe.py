"""Byte-level BPE encoding and decoding by a rank file, with offsets.

The rank file lists every token's bytes and rank.  The tokenizers library
merges characters, so each byte stands for one character; the merge list is
derived from the ranks.  Decoding reverses the table: it looks the bytes of
each id up and joins them.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from topiclake.llm.words import slices

def byte_characters() -> list[str]:
    """The character that stands for each byte: visible Latin-1 characters for
    themselves, the other bytes, in order, for the characters from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [byte for byte in range(256) if byte not in visible]
    return [chr(byte) if byte in visible else chr(0x100 + others.index(byte)) for byte in range(256)]


def read_ranks(content: str) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in content.splitlines() if line)}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge makes the token, applying only merges of lower rank."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(parts[i] + parts[i + 1], len(ranks)), i) for i in range(len(parts) - 1))
        if rank >= ranks[token]:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return (parts[0], parts[1])


def bpe_definition(ranks: dict[bytes, int]) -> str:
    """The rank file as a tokenizers definition that splits texts before merging.

    ``ByteLevel`` splits by the pattern published with the rank files and maps
    the bytes of each match to characters.
    """
    characters = byte_characters()
    name = lambda part: "".join(characters[byte] for byte in part)
    merges = []
    for token in sorted((t for t in ranks if len(t) > 1), key=ranks.__getitem__):
        if pair := _last_merge(token, ranks):
            merges.append((name(pair[0]), name(pair[1])))
    tokenizer = Tokenizer(BPE({name(token): rank for token, rank in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


class TokenBytes:
    """Ids to bytes: a table of all token bytes, one after another."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.tokens = tokens
        self.lengths = np.array([len(token) for token in tokens], np.int64)

    def join(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def starts(self, ids: np.ndarray, data: bytes | None) -> np.ndarray:
        """The character in which each token starts; a token may start inside one."""
        if not len(ids):
            return np.zeros(0, np.int64)
        begins = np.cumsum(self.lengths[ids]) - self.lengths[ids]
        leads = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        return np.cumsum(leads)[begins] - 1


def encode_documents(documents: DataFrame, rank_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, ids array<int>, starts array<int>) of every document, in the rows' order.

    ``starts`` holds the character offset at which each token begins.  A null or
    empty text has empty arrays.  ``rank_file`` is the content of a rank file.
    """
    ranks = read_ranks(rank_file)
    definition = bpe_definition(ranks)
    kind = documents.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from topiclake.llm.tokens import process_encoder

        encoder, table = process_encoder(definition), TokenBytes(ranks)
        for batch in batches:
            for start, stop in slices(batch.column(1)):
                texts = batch.column(1).slice(start, stop - start)
                own = encoder.encode(texts)
                starts = [table.starts(ids, text.as_py()) for ids, text in zip(own, texts.cast(pa.large_binary()), strict=True)]
                bounds = pa.array(np.concatenate([[0], np.cumsum([len(ids) for ids in own])]).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(np.concatenate(x).astype(np.int32))) for x in (own, starts)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, stop - start), *lists], ["id", "ids", "starts"])

    encoded = documents.select(id_column, documents[text_column].cast("string")).mapInArrow(
        encode, f"id {kind}, ids array<int>, starts array<int>"
    )
    return encoded.withColumnRenamed("id", id_column)


def decode_documents(encoded: DataFrame, rank_file: str, id_column: str = "doc_id") -> DataFrame:
    """(id, data binary, text string) from the column ``ids``.

    ``data`` holds the exact bytes.  Ids cut out of a longer text can begin or
    end inside a character; in ``text`` such a fragment reads as U+FFFD.
    """
    ranks = read_ranks(rank_file)
    kind = encoded.schema[id_column].dataType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = TokenBytes(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                lists = part.column(1)
                data = [table.join(lists[i].values.to_numpy()) if lists[i].is_valid else b"" for i in range(len(lists))]
                texts = pa.array([d.decode("utf-8", "replace") for d in data], pa.string())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(data, pa.binary()), texts], ["id", "data", "text"])

    return encoded.select(id_column, "ids").mapInArrow(decode, f"id {kind}, data binary, text string").withColumnRenamed("id", id_column)
