"""Byte-pair encoding and decoding of whole texts.

The vocabulary comes from a tokenizer's JSON file. Text that the split pattern
leaves in one long piece is encoded as a tree: halves in parallel, then windows
around each join are encoded again, growing until both sides agree exactly.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies of this family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECE_CHARS = 1024
_loaded: dict[int, "BytePairCodec"] = {}


def byte_letters() -> dict[str, int]:
    """Vocabulary files write every byte as one visible character: printable
    Latin-1 stands for itself, the other bytes follow from U+0100 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def _has_long_run(text: str, size: int) -> bool:
    """Whether ``size`` characters or more in a row are all white space or all not."""
    if len(text) < size:
        return False
    words = [len(word) for word in text.split()]
    if max(words, default=0) >= size:
        return True
    # Each gap between words takes one character at least; the rest may be one run.
    spare = len(text) - sum(words) - len(words) + 2
    return spare >= size and max(map(len, re.findall(r"\s+", text)), default=0) >= size


class BytePairCodec:
    """Encodes and decodes as the tokenizer described by ``definition`` does
    (byte-level, no normaliser, no template)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        vocab = {token: i for token, i in spec["model"]["vocab"].items() if token not in self.special}
        merged = [vocab[m.replace(" ", "", 1) if isinstance(m, str) else "".join(m)] for m in spec["model"]["merges"]]
        if any(a >= b for a, b in zip(merged, merged[1:])):
            raise ValueError("token ids don't follow the order of merges")
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items()}
        self._core = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self._unsplit = tiktoken.Encoding("unsplit", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(PATTERN)
        self._marks = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        """Token ids; a special token's string in the text is that token."""
        ids, at = [], 0
        if any(mark in text for mark in self.special):
            for mark in self._marks.finditer(text):
                ids += self._encode_plain(text[at : mark.start()])
                ids.append(self.special[mark[0]])
                at = mark.end()
        return ids + self._encode_plain(text[at:] if at else text)

    def _encode_plain(self, text: str) -> list[int]:
        if not _has_long_run(text, PIECE_CHARS):
            return self._core.encode_ordinary(text)
        return [i for piece in self._split.findall(text) for i in self.encode_piece(piece)]

    def encode_piece(self, piece: str) -> list[int]:
        """Ids of text that the split pattern leaves whole, as a tree."""
        single = self._unsplit.encode_ordinary  # lets other threads run meanwhile
        if len(piece) <= PIECE_CHARS:
            return single(piece)
        leaves = [piece[i : i + PIECE_CHARS] for i in range(0, len(piece), PIECE_CHARS)]
        with ThreadPoolExecutor(2) as pool:
            nodes = list(pool.map(single, leaves))
            while len(nodes) > 1:
                joined = list(pool.map(self._join, nodes[0::2], nodes[1::2]))
                nodes = joined + nodes[2 * len(joined) :]
        return nodes[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        """Encoding of two adjoining byte strings from their encodings.

        An encoding is right if each two neighbours in it are right together. So
        once a window's first and last ids are those that stood there before,
        its ids fit between the untouched ones.
        """
        size = 4
        while True:
            a, b = left[-size:], right[:size]
            window = self._core._encode_single_piece(self._core.decode_bytes(a + b))
            starts = len(a) == len(left) or (window[0] == a[0] and len(window) > 1)
            ends = len(b) == len(right) or (window[-1] == b[-1] and len(window) > 1)
            if starts and ends:
                return left[: len(left) - len(a)] + window + right[len(b) :]
            size *= 2

    def decode(self, ids: list[int]) -> bytes:
        """UTF-8 of the text that the ids stand for, special tokens included."""
        return self._core.decode_bytes(ids)


def load_codec(definition: str) -> BytePairCodec:
    """The codec for a definition, built once in each Python process."""
    key = hash(definition)
    if key not in _loaded:
        _loaded[key] = BytePairCodec(definition)
    return _loaded[key]


def packed(ids: list[int]) -> array:
    """Ids as unsigned 32-bit integers (little-endian machines)."""
    return array("I", ids)


def encode_documents(documents: DataFrame, definition: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, ids, decoded, round_trip): token ids as little-endian unsigned
    32-bit integers, the text decoded from them, and whether it is the one given.

    Whole texts are encoded; a null text is empty and has no ids. Copies get
    equal ids. Other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(shared.value)
        for batch in batches:
            for lo in range(0, batch.num_rows, 256):
                part = batch.slice(lo, 256)
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                decoded = pa.array([codec.decode(i) for i in ids], pa.binary()).cast(pa.string())
                same = pc.equal(decoded, pc.fill_null(part.column(1).cast(pa.string()), ""))
                yield pa.record_batch([part.column(0), pa.array([packed(i).tobytes() for i in ids], pa.binary()), decoded, same], names=[key, "ids", "decoded", "round_trip"])

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, ids binary, decoded string, round_trip boolean")


def read_definition(spark: SparkSession, path: str) -> str:
    """A tokenizer's JSON file as text, read on the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()
