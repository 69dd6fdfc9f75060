"""The trie of all conversations' beginnings, with totals of every subtree.

Conversations that begin alike share nodes. What a node's subtree adds up to is
known only after its children's, so nodes are taken from the deepest level up:
each sends its totals forward in time, through a priority queue, to the moment
at which its parent's turn comes. Sorted input and a queue that spills to disk
keep memory bounded however large a trie is.

Nodes with many conversations are few. Each subtree below them goes to one shard,
where it is added up on its own; the shards' roots then send their totals to
those few nodes, which are added up in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import pickle
import tempfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Most nodes above the shards, and conversations that a subtree of a shard may always have.
UPPER_NODES, SUBTREE = 1 << 16, 256
#: Messages that a queue holds in memory, and ids that are joined to one text at a time.
QUEUE, JOINED = 1 << 18, 1 << 14

_ROOT = bytes(16)


class SpillingQueue:
    """A priority queue of tuples that keeps at most ``limit`` in memory.

    When it is full, its contents become a sorted run in a scratch file of the task, which vanishes with it.
    """

    def __init__(self, limit: int | None = None):
        self.limit, self.heap, self.runs = limit or QUEUE, [], []

    def push(self, item: tuple) -> None:
        heapq.heappush(self.heap, item)
        if len(self.heap) > self.limit:
            run = self._run(sorted(self.heap))
            self.heap = []
            heapq.heappush(self.runs, (next(run), id(run), run))

    @staticmethod
    def _run(items: list[tuple]) -> Iterator[tuple]:
        file = tempfile.TemporaryFile()
        for a in range(0, len(items), 1024):
            pickle.dump(items[a:a + 1024], file)
        blocks = -(-len(items) // 1024)
        items.clear()
        file.seek(0)

        def read():
            with file:
                for _ in range(blocks):
                    yield from pickle.load(file)
        return read()

    def pop_at(self, place: tuple) -> Iterator[tuple]:
        """Take out all items that begin with ``place``, which must be the smallest place left."""
        n = len(place)
        while self.heap and self.heap[0][:n] == place:
            yield heapq.heappop(self.heap)
        while self.runs and self.runs[0][0][:n] == place:
            item, order, run = self.runs[0]
            yield item
            following = next(run, None)
            if following is None:
                heapq.heappop(self.runs)
            else:
                heapq.heapreplace(self.runs, (following, order, run))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on every conversation's path, of turns sorted by conversation and place."""
    names = ["node", "parent", "depth", "id", "bytes", "ends"]
    types = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_()]
    last = None
    for batch in batches:
        out = []
        for i, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
            if last is None or last[3] != i:
                if last:
                    out.append((*last, True))
                last = _ROOT, None, 0, i, 0
            if turn is not None:
                out.append((*last, False))
                last = hashlib.blake2b(last[0] + turn, digest_size=16).digest(), last[0], last[2] + 1, i, size
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)
    if last:
        yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip((*last, True), types)], names=names)


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up nodes sorted from the deepest level up, each with what it has received from elsewhere."""
    queue = SpillingQueue()
    for batch in batches:
        out = []
        for node, parent, depth, children, leaves, saved in zip(*(c.to_pylist() for c in batch.columns)):
            for _, _, own_leaves, own_saved in queue.pop_at((-depth, node)):
                children, leaves, saved = children + 1, leaves + own_leaves, saved + own_saved
            leaves = leaves or 1
            out.append((node, children, leaves, saved))
            if parent is not None:
                queue.push((1 - depth, parent, leaves, saved))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "n_children", "n_leaves", "saved"])


def _added_up(nodes: DataFrame) -> DataFrame:
    return (nodes.sortWithinPartitions(F.desc("depth"), "node").select("node", "parent", "depth", "children", "leaves", "saved")
            .mapInArrow(_totals, "node binary, n_children long, n_leaves long, saved long"))


def build_trie(turns: DataFrame, key: str, place: str, content: list[str], text: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and which conversations end at which: (node, key).

    A node is a distinct sequence of a conversation's first turns, as told apart by the columns ``content``; the root is
    the empty one. Its columns: node and parent (null at the root), the nodes' keys; depth; ``key`` and parent_``key``, the smallest
    conversation of each, a whole number; n_convs, n_children and n_leaves, the conversations through it, its children, and the childless
    nodes of its subtree; saved_bytes, what storing each node of the subtree once saves of UTF-8 bytes of ``text``.

    Turns are ordered by ``place``, null first, and equal places by content. Null content is a turn like any other, unless all of it is
    null: such a row has no turn but names a conversation, which may have no others. Repeated rows are repeated turns, rows with a null
    ``key`` take no part, and an empty table has no nodes. One conversation's turns are read one after another in one task.
    """
    spark = turns.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    told = F.concat(*(x for c in content for x in (F.coalesce(F.octet_length(c).cast("string"), F.lit("-")), F.lit(":"), F.coalesce(c, F.lit("")))))
    turn = F.when(~F.expr(" and ".join(f"`{c}` is null" for c in content)), F.substring(F.unhex(F.sha2(told, 256)), 1, 16))
    rows = turns.filter(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), turn.alias("turn"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("bytes"), F.col(place).alias("place"))
    ordered = rows.repartition(parts, "id").sortWithinPartitions("id", F.asc_nulls_first("place"), "turn").select("id", "turn", "bytes")
    paths = cut_lineage(ordered.mapInArrow(_paths, "node binary, parent binary, depth long, id long, bytes long, ends boolean"), "paths")
    nodes = cut_lineage(paths.groupBy("node").agg(F.min("parent").alias("parent"), F.min("depth").alias("depth"), F.min("id").alias("id"), F.count("*").alias("n_convs"),
                                                  ((F.count("*") - 1) * F.min("bytes")).alias("saved")), "nodes")

    # all nodes together have as many conversations as there are rows, so that few have more than this
    most = F.lit(max(SUBTREE, paths.count() // UPPER_NODES))
    upper = nodes.filter(F.col("n_convs") > most)
    inside, below = F.broadcast(upper.select("node")), F.broadcast(upper.select(F.col("node").alias("parent")))
    outside = paths.select("node", "parent", "id", "depth").join(inside, "node", "left_anti")
    tops = outside.join(below, "parent", "left_semi").union(outside.filter("depth = 0").select("parent", "node", "id", "depth")).select("id", F.col("node").alias("top"))
    lower = nodes.filter(F.col("n_convs") <= most).join(tops, "id").withColumns({"children": F.lit(0).cast("long"), "leaves": F.lit(0).cast("long")})
    sent = F.when(F.col("node") != F.col("top"), F.col("parent"))
    summed = cut_lineage(_added_up(lower.withColumn("parent", sent).repartition(parts, "top")), "subtrees")

    roots = summed.join(nodes.select("node", "parent"), "node").join(below, "parent", "left_semi")
    received = roots.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("more"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    above = upper.join(received, "node", "left").select("node", "parent", "depth", zero("children").alias("children"), zero("leaves").alias("leaves"), (F.col("saved") + zero("more")).alias("saved"))
    totals = summed.union(_added_up(above.coalesce(1)))

    # nodes with many children are above the shards, and known everywhere
    known = F.broadcast(upper.select(F.col("node").alias("parent"), F.col("id").alias("upper_id")))
    others = nodes.select(F.col("node").alias("asked"), F.col("id").alias("lower_id"))
    found = (nodes.drop("saved").join(known, "parent", "left").withColumn("asked", F.when(F.col("upper_id").isNull(), F.col("parent")).otherwise(F.col("node")))
             .join(others, "asked", "left").join(totals, "node"))
    result = found.select("node", "parent", "depth", F.col("id").alias(key), F.coalesce("upper_id", "lower_id").alias(f"parent_{key}"), "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"))
    return result, paths.filter("ends").select("node", F.col("id").alias(key))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of one group's numbers, in order, as texts."""
    for batch in batches:
        groups, numbers = (c.to_pylist() for c in batch.columns)
        out, start = [], 0
        for k in range(1, len(groups) + 1):
            if k == len(groups) or groups[k] != groups[start] or k - start == JOINED:
                out.append((groups[start], numbers[start], ",".join(map(str, numbers[start:k]))))
                start = k
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "first", "text"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, digest = None, None
    for batch in batches:
        out = []
        for group, text in zip(*(c.to_pylist() for c in batch.columns)):
            if group != now:
                if now is not None:
                    out.append((now, digest.hexdigest()))
                now, digest = group, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["node", "sha256"])
    if now is not None:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["node", "sha256"])


def digest_members(members: DataFrame, key: str) -> DataFrame:
    """(node, sha256) of each node's numbers ``key``, ascending and joined by commas.

    Sorting and writing the numbers is split over all tasks however many one node has; only the hash itself reads a node's text in a row.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = members.select("node", F.col(key).alias("number"))
    texts = rows.repartitionByRange(parts, "node", "number").sortWithinPartitions("node", "number").mapInArrow(_texts, "node binary, first long, text string")
    return texts.repartition(parts, "node").sortWithinPartitions("node", "first").select("node", "text").mapInArrow(_digests, "node binary, sha256 string")
