"""Connected components of a table of links, by union-find within partitions and pointers between them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def root(self, x: int) -> int:
        while (p := self.parent.get(x, x)) != x:
            self.parent[x] = self.parent.get(p, p)
            x = p
        return x

    def join(self, a: int, b: int) -> bool:
        """Whether a and b were apart."""
        a, b = self.root(a), self.root(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)
            self.parent.setdefault(min(a, b), min(a, b))
        return a != b


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    forest = Forest()
    for batch in batches:
        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            forest.join(a, b)
    below = [(x, forest.root(x)) for x, p in forest.parent.items() if x != p]
    if below:
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*below)], names=["a", "b"])


def components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that a link (a, b) joins to a smaller one; component is the smallest id reachable.

    Every round keeps one pointer from each id to the smallest id it is known to be linked with, follows it one step
    further, and carries what else an id was linked with over to that smallest one. It ends when all pointers
    lead to ids that point nowhere.
    """
    links = links.select(F.col("a").cast("long"), F.col("b").cast("long"))
    while True:
        links = cut_lineage(links.mapInArrow(_grow, "a long, b long"), "links")
        least = links.groupBy("a").agg(F.min("b").alias("least"), F.count_distinct("b").alias("n"))
        onward = least.select(F.col("a").alias("least"), F.col("least").alias("next"))
        pointers = cut_lineage(least.join(onward, "least", "left").select("a", F.coalesce("next", "least").alias("b"), "least", "n", F.col("next").isNotNull().alias("moved")), "pointers")
        state = pointers.agg(F.coalesce(F.bool_or(F.col("moved") | (F.col("n") > 1)), F.lit(False))).head()[0]
        if not state:
            return pointers.select(F.col("a").alias("id"), F.col("b").alias("component"))
        several = pointers.filter("n > 1").select("a", "least")
        others = links.join(several, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = pointers.select("a", "b").union(others)
