"""Benchmark decontamination by q-gram filtering and banded alignment.

An item of m characters found in a text with at most k edits shares at least
m - q + 1 - k*q of its q-grams with it, all on diagonals (position in the text
less position in the item) within k of each other. Shared q-grams are counted
in overlapping bands of diagonals; where a band reaches that number, the region
is verified by alignment within the band. So no match within the budget is
missed and none is reported unverified.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Q = 8
BLOCK_CHARS = 1 << 20
FILTER_BITS = 22
#: Characters of a text searched at a time, and the shared q-grams above which
#: a part is halved.
PART_CHARS = 1 << 17
PART_PAIRS = 1 << 22
_LOWER = np.arange(128, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[9:14] = 32


def characters(text: str) -> np.ndarray:
    """Code points with A-Z in lower case and every white space as a blank."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    ascii_ = points < 128
    points[ascii_] = _LOWER[points[ascii_]]
    return points


def grams(points: np.ndarray) -> np.ndarray:
    """64-bit hash of the Q characters from every position, in three doublings."""
    h = points.astype(np.uint64) + np.uint64(1)
    factor = 0x9E3779B97F4A7C15
    for step in (1, 2, 4):
        h = h[:-step] * np.uint64(factor) + h[step:]
        factor = factor * factor % (1 << 64)
    return h ^ (h >> np.uint64(29))


@dataclass(frozen=True)
class ItemIndex:
    """Benchmark items with their edit budgets and sorted q-grams."""

    keys: list
    points: list[np.ndarray]
    lengths: np.ndarray
    budget: np.ndarray
    hashes: np.ndarray
    item: np.ndarray
    at: np.ndarray
    seen: np.ndarray  # whether any q-gram has these low bits


def index_items(keys: list, texts: list[str], error_rate: float) -> ItemIndex:
    """The budget is ``error_rate`` of the length, but never so much that the
    filter's bound would fall below one shared q-gram."""
    points = [characters(t.strip()) for t in texts]
    lengths = np.array([len(p) for p in points], np.int64)
    budget = np.minimum((lengths * error_rate).astype(np.int64), (lengths - Q) // Q)
    parts = [grams(p) for p in points]
    hashes = np.concatenate(parts)
    item = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    at = np.concatenate([np.arange(len(p)) for p in parts])
    order = np.argsort(hashes, kind="stable")
    seen = np.zeros(1 << FILTER_BITS, bool)
    seen[hashes & np.uint64((1 << FILTER_BITS) - 1)] = True
    return ItemIndex(keys, points, lengths, budget, hashes[order], item[order], at[order], seen)


def find_items(text: str, index: ItemIndex) -> list[tuple[int, int, int, int]]:
    """(item number, start, end, edits) of each item's best match in the text.

    The text is searched in parts that overlap by more than a match can be long,
    so memory doesn't grow with it."""
    best: dict[int, tuple[int, int, int]] = {}
    overlap = 4 * int(index.lengths.max())
    parts = [(start, PART_CHARS) for start in range(0, max(len(text) - overlap, 1), PART_CHARS)][::-1]
    while parts:
        start, size = parts.pop()
        if not _search_part(characters(text[start : start + size + overlap]), start, index, best, size > overlap):
            parts += [(start + size // 2, size - size // 2), (start, size // 2)]
    return [(i, *found) for i, found in sorted(best.items())]


def _spread(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of each range, ``n`` of them."""
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


def _search_part(points: np.ndarray, offset: int, index: ItemIndex, best: dict[int, tuple[int, int, int]], divisible: bool) -> bool:
    """Enter into ``best`` what the part at ``offset`` holds. False, and nothing
    is done, if it shares too many q-grams with the items and is ``divisible``."""
    if len(points) < Q:
        return True
    hashes = grams(points)
    where = np.flatnonzero(index.seen[hashes & np.uint64((1 << FILTER_BITS) - 1)])
    lo = np.searchsorted(index.hashes, hashes[where], "left")
    n = np.searchsorted(index.hashes, hashes[where], "right") - lo
    where, lo, n = where[n > 0], lo[n > 0], n[n > 0]
    if not len(where):
        return True
    # A run of one character repeats one q-gram, which is taken as an interval.
    opens = np.flatnonzero(np.append(True, (np.diff(where) != 1) | (np.diff(lo) != 0)))
    length = np.diff(np.append(opens, len(where)))
    where, lo, n = where[opens], lo[opens], n[opens]
    _, once = np.unique(lo, return_index=True)
    least = index.lengths - Q + 1 - index.budget * Q
    likely = np.bincount(index.item[_spread(lo[once], n[once])], minlength=len(least)) >= least
    likely[[i for i, found in best.items() if found[2] == 0]] = False
    if not likely.any():
        return True
    if divisible and n.sum() > PART_PAIRS:
        return False
    entry, run = _spread(lo, n), np.repeat(np.arange(len(n)), n)
    chosen = likely[index.item[entry]]
    entry, run = entry[chosen], run[chosen]
    item, diagonal = index.item[entry], where[run] - index.at[entry] + offset
    # Bands are twice as wide as they are far apart, and a match's diagonals
    # spread over at most one step: some band holds them all.
    steps = 2 * index.budget + 1
    band = diagonal // steps[item]
    n_bands = (diagonal + length[run] - 1) // steps[item] - band + 1
    if divisible and n_bands.sum() > PART_PAIRS:
        return False
    band, item, at = _spread(band, n_bands), np.repeat(item, n_bands), np.repeat(index.at[entry], n_bands)
    longest = int(index.lengths.max())
    # Counted from the part's first band, none lies below -longest - 1, so
    # shifted ones are positive and below width.
    zero, shift, width = offset // steps, longest + 2, len(points) + 2 * longest + 6
    # Each place of the item counts once in a band, however often it is shared.
    places = np.unique(((item * width + band - zero[item] + shift) * longest + at)[:, None] + np.array([0, longest]))
    codes, shared = np.unique(places // longest, return_counts=True)
    keep = shared >= least[codes // width]
    tried: dict[tuple, tuple[int, int, int] | None] = {}
    for code in codes[keep]:
        i = int(code // width)
        if i in best and best[i][2] == 0:
            continue
        k, step = int(index.budget[i]), int(steps[i])
        low = (int(code % width) - shift - 1 + int(zero[i])) * step - offset - k
        high = low + 2 * step + 2 * k
        # Only this stretch of text counts; repeated stretches are aligned once.
        begin = max(low, 0)
        stretch = points[begin : max(high + len(index.points[i]), 0)]
        key = (i, low - begin, stretch.tobytes())
        if key not in tried:
            tried[key] = align(index.points[i], stretch, low - begin, high - begin, k)
        if tried[key] and (i not in best or tried[key][2] < best[i][2]):
            start, end, edits = tried[key]
            best[i] = (start + begin + offset, end + begin + offset, edits)
    return True


def align(item: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """(start, end, edits) of the best match of the whole item that starts and
    stays on the diagonals low..high, if it takes at most ``budget`` edits."""
    diagonals = np.arange(low, high + 1)
    far = budget + 1
    inside = (diagonals >= 0) & (diagonals <= len(text))
    cost = np.where(inside, 0, far)
    origin = diagonals.copy()
    steps = np.arange(len(diagonals))
    for row in range(len(item)):
        column = diagonals + row
        usable = (column >= 0) & (column < len(text))
        same = np.zeros(len(diagonals), bool)
        same[usable] = text[column[usable]] == item[row]
        change = np.where(usable, cost + ~same, far)
        skip = np.append(cost[1:] + 1, far)  # an item character missing from the text
        take = skip < change
        new = np.where(take, skip, change)
        start = np.where(take, np.append(origin[1:], 0), origin)
        lead = new - steps  # characters added in the text, from the left
        reach = np.minimum.accumulate(lead)
        source = np.maximum.accumulate(np.where(lead == reach, steps, 0))
        cost, origin = np.minimum(reach + steps, far), start[source]
        if cost.min() > budget:
            return None
    ends = diagonals + len(item)
    cost = np.where((ends >= 0) & (ends <= len(text)), cost, far)
    at = int(cost.argmin())
    return (int(origin[at]), int(ends[at]), int(cost[at])) if cost[at] <= budget else None


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """(key, item, start, end, edits): the benchmark items that documents contain
    with up to ``error_rate`` edits a character, with each item's best match.

    Case and the kind of white space don't count. Items shorter than Q
    characters, null ones included, can't be told from chance and match nothing;
    equal items all match. The items are taken in blocks of about ``BLOCK_CHARS``
    characters, one pass over the documents each, so what is sent to the workers
    is bounded however large the benchmark. Texts are searched whole; null and
    short texts hold nothing. Other columns are not read.
    """
    kind, own = documents.schema[key].dataType.simpleString(), benchmark.schema[item].dataType.simpleString()
    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    schema = f"`{key}` {kind}, `{item}` {own}, start long, end long, edits long"
    found = documents.sparkSession.createDataFrame([], schema)
    for number, index in enumerate(_item_blocks(benchmark, error_rate, item, item_text)):
        part = _search(rows, index, schema)
        found = found.unionByName(part) if number else part
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.1, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``documents`` in which ``find_benchmark_passages`` finds
    nothing, with all their columns and without a join."""
    for index in _item_blocks(benchmark, error_rate, item, item_text):
        documents = _drop(documents, index, text)
    return documents


def _item_blocks(benchmark: DataFrame, error_rate: float, item: str, item_text: str) -> Iterator[ItemIndex]:
    items = benchmark.select(F.col(item).alias("item"), F.trim(F.col(item_text)).alias("text")).where(F.length("text") >= Q)
    n_blocks = 1 + int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS)
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == number).collect()
        block = sorted((r for r in block if len(r["text"].strip()) >= Q), key=lambda r: (str(r["item"]), r["text"]))
        if block:
            yield index_items([r["item"] for r in block], [r["text"] for r in block], error_rate)


def _drop(documents: DataFrame, index: ItemIndex, text: str) -> DataFrame:
    shared = documents.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = [not find_items(t.as_py() or "", shared.value) for t in batch.column(text)]
            yield batch.filter(pa.array(clean, pa.bool_()))

    return documents.mapInArrow(run, documents.schema)


def _search(rows: DataFrame, index: ItemIndex, schema: str) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            keys, out = batch.column(0), []
            for n, text in enumerate(batch.column(1)):
                out += [(n, index.keys[i], s, e, k) for i, s, e, k in find_items(text.as_py() or "", index)]
            if out:
                at, item, start, end, edits = zip(*out)
                found = pd.DataFrame({"start": start, "end": end, "edits": edits}, dtype="int64")
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(at)), pa.array(item), *(pa.array(found[c]) for c in found)], names=names)

    names = [part.split()[0].strip("`") for part in schema.split(", ")]
    return rows.mapInArrow(run, schema)
