"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from collections import deque

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Places on the ring; a table of this many rows is the most the planner sees.
PLACES = 1 << 16


def ring_owners(n_shards: int, virtual_nodes: int, spark) -> list[int]:
    """The shard that owns each place: that of the next virtual node clockwise."""
    point = F.pmod(F.xxhash64("shard", "copy", F.lit("ring")), F.lit(PLACES))
    nodes = spark.range(n_shards).select(F.col("id").alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(virtual_nodes - 1))).alias("copy"))
    at = {r["place"]: r["shard"] for r in nodes.groupBy(point.alias("place")).agg(F.min("shard").alias("shard")).collect()}
    owner, owners = at[min(at)], [0] * PLACES
    for place in reversed(range(PLACES)):
        owner = at.get(place, owner)
        owners[place] = owner
    return owners


def plan_segments(counts: dict[int, int], owners: list[int], n_shards: int) -> list[tuple[int, int, int, int, int]]:
    """(place, first rank, rank after the last, shard, slot of the first): where
    the ranked keys of every place go.

    Shards take one key more or less than the mean. A shard keeps its own keys,
    in ring order, until it is full; the rest continue clockwise to the next
    shard with room. So only keys above a shard's share move.
    """
    home = [0] * n_shards
    for place, n in counts.items():
        home[owners[place]] += n
    least, more = divmod(sum(counts.values()), n_shards)
    fullest = sorted(range(n_shards), key=lambda s: (-home[s], s))
    share = {s: least + (i < more) for i, s in enumerate(fullest)}
    filled, segments, waiting = [0] * n_shards, [], deque()
    for place in sorted(counts):
        shard, n = owners[place], counts[place]
        stay = min(n, share[shard] - filled[shard])
        if stay:
            segments.append((place, 0, stay, shard, filled[shard]))
            filled[shard] += stay
        if stay < n:
            waiting.append((place, stay, n))
    moving: deque = deque()
    for place in [*range(PLACES), *range(PLACES)]:
        while waiting and waiting[0][0] == place:
            moving.append(waiting.popleft())
        shard = owners[place]
        while moving and filled[shard] < share[shard]:
            source, lo, hi = moving.popleft()
            take = min(hi - lo, share[shard] - filled[shard])
            segments.append((source, lo, lo + take, shard, filled[shard]))
            filled[shard] += take
            if lo + take < hi:
                moving.appendleft((source, lo + take, hi))
        if not moving and not waiting:
            break
    return segments


def assign_shards(rows: DataFrame, n_shards: int = 16, virtual_nodes: int = 128, key: str = "doc_id") -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... without
    gaps in each shard). Row counts of the shards are at most one apart.

    Each key hashes to a place on the ring, so no place is hot as long as keys
    differ, whatever the rows hold. Only counts by place reach the planner. Rows
    that repeat a key, or have none, are placed like any others. An empty table
    stays empty. Columns named shard or slot are replaced.
    """
    spark = rows.sparkSession
    place = F.pmod(F.xxhash64(F.col(key), F.lit("key")), F.lit(PLACES)).cast("int")
    counts = {r["place"]: r["n"] for r in rows.groupBy(place.alias("place")).agg(F.count("*").alias("n")).collect()}
    segments = plan_segments(counts, ring_owners(n_shards, virtual_nodes, spark), n_shards)
    plan = spark.createDataFrame(segments, "_place int, _from long, _to long, _shard int, _slot long")
    order = Window.partitionBy("_place").orderBy(F.xxhash64(F.col(key)), F.col(key))
    ranked = rows.drop("shard", "slot").withColumn("_place", place).withColumn("_rank", F.row_number().over(order) - 1)
    inside = (F.col("_rank") >= F.col("_from")) & (F.col("_rank") < F.col("_to"))
    return (
        ranked.join(F.broadcast(plan).withColumnRenamed("_place", "_at"), (F.col("_place") == F.col("_at")) & inside)
        .withColumn("shard", F.col("_shard"))
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_from"))
        .drop("_place", "_rank", "_at", "_from", "_to", "_shard", "_slot")
    )
