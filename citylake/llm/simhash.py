"""Near-duplicate documents by SimHash and covering bit masks.

Every bit position gets a nonzero vector of ``radius + 1`` bits. A table, one
for each nonzero vector v, keeps the positions whose vector has an odd overlap
with v. For any ``radius`` positions some v is orthogonal to all their vectors,
so two fingerprints that differ in no other positions agree in that table:
every pair within the radius meets, without exception.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.llm.components import components
from citylake.llm.tables import stored
from citylake.llm.text_arrays import blocks, utf8

SEED = 42
CELL = 1024


def covering_masks(radius: int, bits: int = 64) -> list[int]:
    """Unsigned masks such that any two values differing in at most ``radius``
    bits are equal under one of them."""
    size = (1 << (radius + 1)) - 1
    vectors = [1 + position % size for position in range(bits)]
    return [sum(1 << p for p, vector in enumerate(vectors) if (vector & table).bit_count() % 2) for table in range(1, size + 1)]


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """SimHash of the word shingles: a bit is set if over half the shingles'
    XXH64 values have it. No word gives zero."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(line[s:e], SEED) for s, e in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())])
    ones = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes) // 8).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, bits): each document's fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in utf8(batch.column(1))], np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=[key, "bits"])

    rows = documents.select(F.col(key), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, bits bigint")


def near_links(points: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) between ``node``s whose ``bits`` differ in at most
    ``radius`` bits. They connect the same nodes as all such pairs would, with
    fewer rows than nodes in each bucket.

    Nodes meet in buckets of equal masked bits. A bucket above ``CELL`` nodes is
    cut into chunks, and each pair of chunks forms a cell of its own, so that no
    task ever holds a whole large bucket.
    """
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(radius)]
    keyed = points.select("node", "bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in masks))).alias("t", "masked"))
    sizes = keyed.groupBy("t", "masked").agg(F.count("*").alias("n")).where("n > 1")
    chunks = F.ceil(F.col("n") / CELL).cast("int")
    chunk = F.pmod(F.xxhash64("node"), chunks).cast("int")
    other = F.explode(F.sequence(F.lit(0), chunks - 1))
    cells = (
        keyed.join(sizes, ["t", "masked"])
        .select("t", "masked", "node", "bits", chunk.alias("chunk"), other.alias("other"))
        .select("t", "masked", F.least("chunk", "other").alias("c1"), F.greatest("chunk", "other").alias("c2"), "node", "bits")
    )
    cell = ["t", "masked", "c1", "c2"]
    ordered = cells.repartition(*cell).sortWithinPartitions(*cell)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch])
            keys = rows[cell].to_numpy()
            last = int(np.flatnonzero((keys != keys[-1]).any(axis=1)).max(initial=-1)) + 1
            rest = rows.iloc[last:]
            if last:
                yield _cell_links(rows.iloc[:last], keys[:last], radius)
        if rest is not None and len(rest):
            yield _cell_links(rest, rest[cell].to_numpy(), radius)

    return ordered.mapInPandas(run, "a bigint, b bigint").distinct()


def _cell_links(rows: pd.DataFrame, keys: np.ndarray, radius: int) -> pd.DataFrame:
    """Spanning links of every cell: pairs of two-node cells at once, larger
    cells by breadth-first search over the nodes not yet reached."""
    node, bits = rows["node"].to_numpy(), rows["bits"].to_numpy().view(np.uint64)
    bounds = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(axis=1)))
    bounds = np.append(bounds, len(rows))
    pairs = bounds[:-1][np.diff(bounds) == 2]
    near = pairs[np.bitwise_count(bits[pairs] ^ bits[pairs + 1]) <= radius]
    a, b = [node[near]], [node[near + 1]]
    for k in np.flatnonzero(np.diff(bounds) > 2):
        open_ = np.arange(bounds[k], bounds[k + 1])
        while len(open_) > 1:
            queue, open_ = [open_[0]], open_[1:]
            while queue and len(open_):
                at = queue.pop()
                close = np.bitwise_count(bits[open_] ^ bits[at]) <= radius
                reached, open_ = open_[close], open_[~close]
                queue.extend(reached)
                a.append(np.full(len(reached), node[at]))
                b.append(node[reached])
    return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})


def near_duplicates(documents: DataFrame, radius: int = 3, shingle: int = 3, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint as 16 hex digits, component_id) for every document.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest key reachable. Keys are integers. Texts
    without a word, null texts included, share fingerprint zero and link like
    any others. Equal fingerprints are one node, however many documents hold
    them, so copies are never paired. An empty table gives an empty result.
    """
    prints = stored(fingerprints(documents, shingle, key, text), "fingerprints")
    points = stored(prints.groupBy("bits").agg(F.min(F.col(key).cast("long")).alias("node")), "fingerprint-classes")
    found = components(near_links(points, radius))
    classes = points.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(classes, "bits").select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
