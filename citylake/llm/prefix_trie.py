"""Prefix trie of conversations: which of them begin with the same turns.

Every turn has a random-looking key made of its place, role and text, and a
prefix is the exclusive or of its turns' keys. A count-min sketch of all
prefixes tells which of them occur once for certain: what follows such a prefix
belongs to one conversation only and becomes nodes where it lies. The others may
be shared and are grouped exactly. Texts stay where they are read; only keys of
fixed size are moved.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citylake.llm.tables import stored

NODE, PARENT = ["d1", "d2"], ["p1", "p2"]
#: Counters in each of the sketch's two rows: four a prefix, within these bounds.
#: Beyond the larger one more prefixes than needed are grouped, with equal results.
MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 25
CHUNK = 1 << 16


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes``: d1, d2 (together the node's identity), conv_id (the smallest
    one of the conversations that begin with it), depth, parent_conv_id, n_convs,
    n_children, n_leaves (childless nodes below it or itself) and saved_bytes
    (text bytes that copies of shared turns take below it, itself included).
    ``ends``: d1, d2 and conv_id of every conversation, by its last node."""

    nodes: DataFrame
    ends: DataFrame


def _xor(column: str, window) -> Column:
    return F.expr(f"bit_xor({column})").over(window)


def prefixes(turns: DataFrame) -> DataFrame:
    """A row for each turn of each conversation: conv_id, depth (from 1), the
    digest of the prefix it ends (d1, d2) and of the one before (p1, p2), the
    bytes of its text, those from here to the end, and whether it is the last.

    Turns are dealt out by range of conversation and order, so a long conversation
    lies in several parts. Running values are taken in each part; what the parts
    before add is broadcast, for the two conversations at most that a part shares
    with its neighbours.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    order = ["conv_id", "turn", "role", "t1", "t2", "copy"]
    keyed = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"), F.xxhash64(F.lit(1), role, text).alias("t1"), F.xxhash64(F.lit(2), text, role).alias("t2"),
        F.octet_length(text).cast("long").alias("bytes"), F.monotonically_increasing_id().alias("copy"),
    )
    dealt = stored(keyed.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "turns")
    edges = dealt.groupBy("part").agg(F.array(F.min("conv_id"), F.max("conv_id")).alias("c")).select(F.explode("c").alias("conv_id")).distinct()
    blocks = dealt.join(F.broadcast(edges), "conv_id").groupBy("conv_id", "part").agg(F.count("*").alias("n"), F.sum("bytes").alias("size"))
    before, whole = Window.partitionBy("conv_id").orderBy("part"), Window.partitionBy("conv_id")
    places = blocks.select("conv_id", "part", *((F.sum(c).over(before) - F.col(c)).alias(f"{c}_before") for c in ("n", "size")), *(F.sum(c).over(whole).alias(f"{c}_whole") for c in ("n", "size")))
    own = Window.partitionBy("conv_id", "part")
    running = own.orderBy(*order[1:]).rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        dealt.join(F.broadcast(places), ["conv_id", "part"], "left")
        .withColumn("depth", F.row_number().over(running) + F.coalesce("n_before", F.lit(0)))
        .withColumn("k1", F.xxhash64("depth", "t1")).withColumn("k2", F.xxhash64("t2", "depth"))
        .withColumn("d1", _xor("k1", running)).withColumn("d2", _xor("k2", running))
        .withColumn("rest", F.coalesce("size_whole", F.sum("bytes").over(own)) - F.coalesce("size_before", F.lit(0)) - F.sum("bytes").over(running) + F.col("bytes"))
        .withColumn("last", F.col("depth") == F.coalesce("n_whole", F.count("*").over(own)))
    )
    local = stored(placed.select("conv_id", "part", "depth", "k1", "k2", "d1", "d2", "bytes", "rest", "last"), "part-prefixes")
    sums = local.join(F.broadcast(edges), "conv_id").groupBy("conv_id", "part").agg(F.expr("bit_xor(k1)").alias("x1"), F.expr("bit_xor(k2)").alias("x2"))
    carried = sums.select("conv_id", "part", *(_xor(f"x{i}", before).bitwiseXOR(F.col(f"x{i}")).alias(f"b{i}") for i in (1, 2)))
    found = local.join(F.broadcast(carried), ["conv_id", "part"], "left")
    for i in (1, 2):
        found = found.withColumn(f"d{i}", F.col(f"d{i}").bitwiseXOR(F.coalesce(f"b{i}", F.lit(0)))).withColumn(f"p{i}", F.col(f"d{i}").bitwiseXOR(F.col(f"k{i}")))
    return found.select("conv_id", "depth", *NODE, *PARENT, "bytes", "rest", "last")


def repeated_cells(found: DataFrame, n_cells: int) -> np.ndarray:
    """The count-min sketch of all prefixes, reduced to what is asked of it: for
    each counter whether it reached two. ``n_cells`` is a power of two.

    Each task counts into two rows of counters that stop at two; these are added
    up chunk by chunk. There are as many tasks as cores, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros((2, n_cells), np.uint8)
        for batch in batches:
            for row, digest in zip(cells, batch.columns):
                values, n = np.unique(digest.to_numpy() & (n_cells - 1), return_counts=True)
                row[values] = np.minimum(row[values] + n, 2)
        chunks = cells.reshape(-1, CHUNK)
        for k in np.flatnonzero(chunks.any(axis=1)):
            yield pa.record_batch([pa.array([k], pa.int32()), pa.array([chunks[k].tobytes()], pa.binary())], names=["chunk", "cells"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, total = -1, np.zeros(CHUNK, np.uint8)
        for batch in batches:
            for k, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if k != number:
                    yield from shown(number, total)
                    number, total = k, np.zeros(CHUNK, np.uint8)
                total = np.minimum(total + np.frombuffer(cells.as_buffer(), np.uint8), 2)
        yield from shown(number, total)

    def shown(number: int, total: np.ndarray) -> Iterator[pa.RecordBatch]:
        if number >= 0:
            yield pa.record_batch([pa.array([number], pa.int32()), pa.array([np.packbits(total > 1).tobytes()], pa.binary())], names=["chunk", "cells"])

    cores = found.sparkSession.sparkContext.defaultParallelism
    counted = found.select(*NODE).coalesce(cores).mapInArrow(count, "chunk int, cells binary")
    summed = counted.repartition("chunk").sortWithinPartitions("chunk").mapInArrow(add, "chunk int, cells binary")
    bits = np.zeros((2 * n_cells // CHUNK, CHUNK // 8), np.uint8)
    for row in summed.collect():
        bits[row["chunk"]] = np.frombuffer(row["cells"], np.uint8)
    return bits.reshape(2, -1)


def screened(found: DataFrame) -> DataFrame:
    """``found`` with ``alone``: whether the sketch proves that the prefix and the
    one before it each occur in a single conversation."""
    n_cells = min(max(1 << (4 * found.count()).bit_length(), MIN_CELLS), MAX_CELLS)
    shared = found.sparkSession.sparkContext.broadcast(repeated_cells(found, n_cells))

    def once(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
        proved = np.zeros(batch.num_rows, bool)
        for row, name in zip(shared.value, names):
            cell = batch.column(name).to_numpy() & (n_cells - 1)
            proved |= (row[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 0
        return proved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inner = batch.column("depth").to_numpy() > 1
            yield pa.record_batch([*batch.columns, pa.array(once(batch, NODE) & once(batch, PARENT) & inner)], names=[*batch.schema.names, "alone"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in found.schema)
    return found.mapInArrow(run, f"{columns}, alone boolean")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    A node is a distinct sequence of first turns, each a role and a text, down
    from the root, which has none. Turns are taken by number, null first, then
    role and a digest of the text; repeated rows are turns of their own. A null
    role or text is empty. ``conversations`` may name further conv_ids, which
    without turns belong to the root only. conv_id is an integer. Without any
    conversation there is no node. Further columns are not read.
    """
    rows = stored(screened(stored(prefixes(turns), "prefixes")), "screened-prefixes")
    at_root = [F.lit(0).alias("depth"), *(F.lit(0).cast("long").alias(c) for c in NODE), *(F.lit(None).cast("long").alias(c) for c in PARENT), F.lit(0).cast("long").alias("bytes")]
    started = rows.where("depth = 1")
    roots = started.select("conv_id", *at_root, "rest", F.lit(False).alias("last"))
    if conversations is not None:
        without = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct().join(started, "conv_id", "left_anti")
        roots = roots.unionByName(without.select("conv_id", *at_root, F.lit(0).cast("long").alias("rest"), F.lit(True).alias("last")))
    alone = rows.where("alone")
    grouped = stored(rows.where("not alone").drop("alone").unionByName(roots), "shared-prefixes")

    # The smallest conversation of a node stands for it, and for all that only it
    # holds below. What others hold there beyond their own such parts is saved.
    first = F.min(F.struct("conv_id", "rest", "last"))
    found = stored(grouped.groupBy(*NODE).agg(first.alias("f"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("depth", *PARENT))).select("*", "f.*").drop("f"), "nodes")
    children = found.where("depth > 0").groupBy(*(F.col(p).alias(n) for p, n in zip(PARENT, NODE))).agg(F.count("*").alias("n"))
    single = F.col("n_convs") == 1
    n_children = F.when(single, F.when(F.col("last"), 0).otherwise(1)).otherwise(F.coalesce("n", F.lit(0))).cast("long")
    nodes = stored(found.join(children, NODE, "left").withColumn("n_children", n_children).drop("n"), "counted-nodes")
    own = nodes.groupBy("conv_id").agg(F.max("rest").alias("own"), F.max(F.when(single | (F.col("n_children") == 0), 1).otherwise(0)).alias("leaf"))
    saved = F.greatest(F.col("rest") - F.coalesce("own", F.lit(0)), F.lit(0))
    below = grouped.join(own, "conv_id", "left").groupBy(*NODE).agg(F.sum(F.coalesce("leaf", F.lit(0))).cast("long").alias("n_leaves"), F.sum(saved).alias("saved_bytes"))

    parents = nodes.where("n_convs > 1 or depth = 0").select(*(F.col(n).alias(p) for p, n in zip(PARENT, NODE)), F.col("conv_id").alias("above"))
    above = F.when(F.col("depth") > 0, F.coalesce("above", "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    shared = nodes.join(parents, PARENT, "left").withColumn("parent_conv_id", above).join(below, NODE).select(*NODE, *columns)
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tails = alone.select(*NODE, "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), one.alias("n_convs"), F.when(F.col("last"), none).otherwise(one).alias("n_children"), one.alias("n_leaves"), none.alias("saved_bytes"))
    return PrefixTrie(shared.unionByName(tails), grouped.where("last").select(*NODE, "conv_id").unionByName(alone.where("last").select(*NODE, "conv_id")))


def list_digests(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, sha256) of each key's comma-joined integers in ascending order.

    Integers are dealt out by range, so those of a frequent key are put into text
    in many tasks; the task that digests them reads a row for thousands, one after
    the other. Keys are integers and not null."""

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy() for c in batch.columns]
            change = np.zeros(max(batch.num_rows - 1, 0), bool)
            for column in columns[:-1]:
                change |= column[1:] != column[:-1]
            starts = np.flatnonzero(np.append(batch.num_rows > 0, change))
            ends = np.append(starts[1:], batch.num_rows)
            joined = [",".join(map(str, columns[-1][s:e].tolist())) for s, e in zip(starts, ends)]
            yield pa.record_batch([*(pa.array(c[starts]) for c in columns), pa.array(joined, pa.string())], names=[*keys, value, "joined"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, hashlib.sha256()
        for batch in batches:
            done = []
            for *key, text in zip(*(batch.column(c).to_pylist() for c in (*keys, "joined"))):
                if key == current:
                    digest.update(b",")
                else:
                    done += [(*current, digest.hexdigest())] if current else []
                    current, digest = key, hashlib.sha256()
                digest.update(text.encode())
            yield from shown(done)
        yield from shown([(*current, digest.hexdigest())] if current else [])

    def shown(done: list[tuple]) -> Iterator[pa.RecordBatch]:
        if done:
            *columns, found = zip(*done)
            yield pa.record_batch([*(pa.array(c, pa.int64()) for c in columns), pa.array(found, pa.string())], names=[*keys, "sha256"])

    longs = rows.select(*(F.col(c).cast("long").alias(c) for c in (*keys, value)))
    kinds = ", ".join(f"{c} bigint" for c in keys)
    parts = longs.repartitionByRange(*keys, value).sortWithinPartitions(*keys, value).mapInArrow(texts, f"{kinds}, {value} bigint, joined string")
    return parts.repartition(*keys).sortWithinPartitions(*keys, value).select(*keys, "joined").mapInArrow(digests, f"{kinds}, sha256 string")
