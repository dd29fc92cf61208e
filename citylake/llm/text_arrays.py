"""Texts as numpy arrays: byte buffers, hashed character spans and words.

Texts of an Arrow batch are laid end to end as UTF-8 with a pad between them,
so that one vectorised pass serves many documents and no span crosses from one
document into the next. A span's hash depends on its bytes only, never on where
it lies or what else is in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

PAD = b"\n" * 8
BLOCK_BYTES = 2 << 20
LONG_SPAN = 256
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()


class TextBlock:
    """Some documents' texts in one buffer; ``starts``/``ends`` delimit them."""

    def __init__(self, texts: list[bytes | None]):
        parts = [t or b"" for t in texts]
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        self.bytes = np.frombuffer(PAD.join([b"", *parts, b""]), np.uint8)
        self.starts = len(PAD) + np.concatenate(([0], np.cumsum(lengths + len(PAD))[:-1])).astype(np.int64)
        self.ends = self.starts + lengths
        self._sums: tuple[np.ndarray, np.ndarray] | None = None

    def __len__(self) -> int:
        return len(self.starts)

    def span_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """64-bit hash of the bytes in each [start, end)."""
        if self._sums is None:
            n = len(self.bytes)
            power = np.full(n + 1, _BASE, np.uint64)
            power[0] = 1
            np.cumprod(power, out=power)
            inverse = np.full(n + 1, _BASE_INVERSE, np.uint64)
            inverse[0] = 1
            np.cumprod(inverse, out=inverse)
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(_BYTE_VALUES[self.bytes] * power[:-1], out=sums[1:])
            self._sums = sums, inverse
        sums, inverse = self._sums
        return mix((sums[end] - sums[start]) * inverse[start])

    def text_hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """As :meth:`span_hash`, for words and lines of any length. Long ones can be
        built so that their sums agree, so they get a hash without that weakness."""
        found = self.span_hash(start, end)
        for k in np.flatnonzero(end - start > LONG_SPAN):
            found[k] = xxhash.xxh3_64_intdigest(self.bytes[start[k] : end[k]].tobytes())
        return found

    def grams(self, n: int) -> np.ndarray:
        """Hash of the n bytes from every position (n at most the pad)."""
        at = np.arange(len(self.bytes) - n + 1)
        return self.span_hash(at, at + n)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and the index of each document's first
        word (one more entry closes the last document)."""
        gap = SPACE[self.bytes]
        edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
        start, end = edge[0::2], edge[1::2]
        return start, end, np.searchsorted(start, np.append(self.starts, len(self.bytes)))

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum over each document of one value for each byte."""
        sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
        return sums[self.ends] - sums[self.starts]


def blocks(texts: list[bytes | None], max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """(from, to, block) over consecutive texts, each block about ``max_bytes``
    large, so that work arrays stay small whatever the batch holds."""
    lo = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= max_bytes:
            yield lo, i + 1, TextBlock(texts[lo : i + 1])
            lo, size = i + 1, 0
    if lo < len(texts):
        yield lo, len(texts), TextBlock(texts[lo:])


def group_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds``."""
    sums = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]
