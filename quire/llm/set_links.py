"""Links between sets of word shingles that are alike, among those that share a bucket.

Sets that hang together through shared buckets form a cluster. Clusters that are
cheap to compare completely are, in one task each. In larger ones the
sets of each bucket first meet a few central ones, which links most of
what belongs together. Then every set not in its bucket's main group
is compared with all of the bucket, block by block over many tasks, so that
no pair that shares a bucket goes unchecked unless it is already in one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.llm.bloom import possible_members
from quire.llm.components import Forest, components
from quire.llm.ragged import shingle_sets, slices
from quire.session import cut_lineage

#: Most sets of a cluster that one task compares, central sets of a bucket, and shingles of the sets that are compared with all others of their bucket together.
CLUSTER, CENTRAL, BLOCK = 400, 48, 1 << 19
#: One task also compares a cluster of more sets if it has no more shingles than a block and looks up no more than these: each set is looked up
#: among all shingles of its cluster, which takes some seconds. This way each set is sent once, and not for every bucket that it is in.
LOOKUPS = 1 << 30


def _full_sets(width: int):
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets, at = shingle_sets(rows.column("text"), width)
                elements = pa.array([sets[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], elements], names=["id", "group", "whole", "elements"])
    return full


def alike(asked: list[np.ndarray], others: list[np.ndarray], percent: int) -> Iterator[np.ndarray]:
    """For each set asked about, the places of the other sets that are at least ``percent`` like it."""
    flat = np.concatenate(others)
    sizes = np.array(list(map(len, others)))
    starts = np.cumsum(sizes) - sizes
    known, codes = np.unique(flat, return_inverse=True)
    marked = np.zeros(len(known) + 1, np.int32)
    for own in asked:
        at = np.searchsorted(known, own)
        at = at[(at < len(known)) & (known[np.minimum(at, len(known) - 1)] == own)]
        marked[at] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[at] = 0
        yield np.flatnonzero(100 * common >= percent * (len(own) + sizes - common))


def _compare(percent: int):
    """Links within each (group, block) of a sorted partition, as few as hold together what is alike."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, forest, asked, waiting, out = None, Forest(), [], [], []

        def meet():
            if waiting and asked:
                ids = [i for i, _ in waiting]
                for (own, _), found in zip(asked, alike([s for _, s in asked], [s for _, s in waiting], percent)):
                    out.extend((own, ids[k]) for k in found.tolist() if forest.join(own, ids[k]))
            waiting.clear()

        for batch in batches:
            rows = (row for part in slices(batch, "elements") for row in zip(*(c.to_pylist() for c in part.columns)))
            for group, block, asks, i, elements in rows:
                if (group, block) != now:
                    meet()
                    now, forest, asked = (group, block), Forest(), []
                own = i, np.frombuffer(elements, np.uint64)
                if asks:
                    asked.append(own)
                waiting.append(own)
                if len(waiting) >= 1024 and not asks:
                    meet()
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])
                out = []
        meet()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=["a", "b"])
    return compare


def _linked(meetings: DataFrame, percent: int, name: str) -> DataFrame:
    """Compare those that ask with all others of their (group, block): links (a, b)."""
    parts = int(meetings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = meetings.select("group", "block", "asks", "id", "elements").repartition(parts, "group", "block").sortWithinPartitions("group", "block", F.desc("asks"))
    return cut_lineage(rows.mapInArrow(_compare(percent), "a long, b long"), name)


def link_buckets(texts: DataFrame, sets: DataFrame, spread: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that join all sets alike among those that share a bucket.

    ``texts`` has the rows (id, code, text); ``sets`` for each set to be compared its number ``set``, the id and code of
    a text that has it, and its size n; ``spread`` the buckets of sets, as (bucket, set). Sets are alike if they share ``percent`` per cent of the shingles of ``width`` words that either has.
    """
    spread = spread.select("bucket", F.col("set").alias("id"))
    # most buckets have one set only; a bare count tells them, before more is gathered about the others
    shared = cut_lineage(spread.groupBy("bucket").count().filter("count > 1").select("bucket"), "shared-buckets")
    spread = cut_lineage(possible_members(spread, shared, "bucket"), "spread")
    # buckets with the same members are one
    buckets = (spread.groupBy("bucket").agg(F.count("*").alias("members"), F.min("id").alias("first"), F.bit_xor(F.xxhash64("id")).alias("who")).filter("members > 1")
               .groupBy("members", "first", "who").agg(F.min("bucket").alias("bucket")).drop("who"))
    members = cut_lineage(spread.join(buckets, "bucket"), "buckets")
    clusters = components(members.filter("id > first").select(F.col("id").alias("a"), F.col("first").alias("b")).distinct())
    inside = clusters.union(clusters.select("component", "component").distinct())
    asked = cut_lineage(inside.join(sets.select(F.col("set").alias("_set"), F.col("id").alias("_id"), "code", "n"), F.col("id") == F.col("_set"))
                        .select(F.col("_id").alias("id"), "code", "_set", "component", "n"), "clusters")
    sizes = asked.groupBy("component").agg(F.count("*").alias("size"), F.sum("n").alias("shingles"))
    whole = (F.col("size") <= CLUSTER) | (F.col("shingles") <= BLOCK) & (F.col("size") * F.col("shingles") <= LOOKUPS)
    asked = cut_lineage(asked.join(sizes.select("component", whole.alias("whole")), "component"), "asked")
    # rows repeated under one id have the same text
    texts = possible_members(texts, asked, "id").join(asked, ["id", "code"]).select("_set", "component", "whole", "text")
    sets = cut_lineage(texts.mapInArrow(_full_sets(width), "id long, group long, whole boolean, elements binary"), "sets")
    small = sets.filter("whole").withColumns({"block": F.lit(-1), "asks": F.lit(True)})
    links = _linked(small, percent, "alike")
    sets = sets.filter("not whole").select("id", "elements")

    large = cut_lineage(members.join(asked.filter("not whole").select(F.col("_set").alias("id"), "n"), "id")
                        .select("id", F.col("bucket").alias("group"), "members", "n"), "large")
    if large.isEmpty():
        return links
    # a set in many full buckets is like many others
    central = large.groupBy("id").agg(F.sum("members").alias("company"))
    ranked = large.join(central, "id").withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("company"), "id"))).filter(F.col("place") <= CENTRAL)
    parts = F.ceil(F.col("members") / 2048).cast("int")
    meetings = (ranked.select("id", "group", F.explode(F.sequence(F.lit(0), parts - 1)).alias("block"), F.lit(True).alias("asks"))
                .union(large.join(ranked.select("id", "group"), ["id", "group"], "left_anti").select("id", "group", F.pmod(F.xxhash64("id"), parts).cast("int"), F.lit(False))))
    near = _linked(meetings.join(sets, "id"), percent, "alike-central")

    found = components(near).withColumnRenamed("component", "own")
    placed = cut_lineage(large.join(found, "id", "left").withColumn("own", F.coalesce("own", "id")), "placed")
    main = (placed.groupBy("group", "own").count().groupBy("group").agg(F.max_by("own", F.struct("count", "own")).alias("main")))
    apart = placed.join(main, "group").filter("own != main")
    # blocks of sets of like size, which only need to meet sets of about that size
    apart = cut_lineage(apart.withColumn("block", F.floor((F.sum("n").over(Window.partitionBy("group").orderBy("n", "id")) - F.col("n")) / BLOCK).cast("int")), "apart")
    spans = apart.groupBy("group", "block").agg(F.min("n").alias("least"), F.max("n").alias("most"))
    asking = apart.select("id", "group", "block", F.lit(True).alias("asks"))
    others = (placed.join(spans, "group").filter((100 * F.col("n") >= percent * F.col("least")) & (percent * F.col("n") <= 100 * F.col("most")))
              .select("id", "group", "block").join(asking.drop("asks"), ["id", "group", "block"], "left_anti").withColumn("asks", F.lit(False)))
    return links.union(near).union(_linked(asking.union(others).join(sets, "id"), percent, "alike-apart"))
