"""Exact search for the vectors with the largest inner products, by M-trees.

One more coordinate, the root of what a vector's squared length lacks to the
largest, makes all vectors equally long, and then a larger inner product with a query means
a smaller distance. The vectors are dealt over shards of bounded size. Each
shard's M-tree keeps its vectors in pages: a page has a routing vector, a
covering radius and its distance to the root's routing vector, and each
vector its distance to the page's. A block of queries visits the pages of a
shard best first; by the triangle inequality these stored distances
show which pages and vectors cannot be among the best, so that their distances are
never computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.session import cut_lineage

#: Vectors of a shard, of a page, and queries that visit pages together.
SHARD, PAGE, BLOCK = 1 << 18, 256, 512

_ROWS = "shard string, query boolean, ids array<long>, vectors binary, near binary, root_distance double, radius double"


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.RecordBatch]]:
    """The batches of a partition sorted by shard, cut where the shard changes."""
    for batch in batches:
        names = batch.column("shard").dictionary_encode().indices.to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(names)) + 1).tolist(), len(names)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield batch.column("shard")[a].as_py(), batch.slice(a, b - a)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Between all rows of a and b."""
    squares = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)
    return np.sqrt(np.maximum(squares, 0))


def build_pages(ids: np.ndarray, vectors: np.ndarray, longest: float) -> Iterator[dict]:
    """The pages of one M-tree. Routing vectors are some of the vectors; crowded ones get several pages."""
    whole = np.column_stack([vectors, np.sqrt(np.maximum(longest - (vectors * vectors).sum(1), 0))])
    routing = whole[:: max(1, len(whole) // max(1, 2 * len(whole) // PAGE))]
    nearest, distance = np.empty(len(whole), np.int64), np.empty(len(whole))
    for a in range(0, len(whole), 4096):
        d = _distances(whole[a:a + 4096], routing)
        nearest[a:a + 4096], distance[a:a + 4096] = d.argmin(1), d.min(1)
    root = _distances(routing, routing[:1])[:, 0]
    order = np.lexsort((distance, nearest))
    for own in np.split(order, np.flatnonzero(np.diff(nearest[order])) + 1):
        for a in range(0, len(own), PAGE):
            at = own[a:a + PAGE]
            # the routing vector comes first in its page's vectors
            yield {"query": False, "ids": ids[at], "vectors": np.vstack([routing[nearest[at[0]]], whole[at]]).tobytes(),
                   "near": distance[at].tobytes(), "root_distance": float(root[nearest[at[0]]]), "radius": float(distance[at].max())}


class Tree:
    """The pages of one shard, ready to be searched."""

    def __init__(self, rows: list[dict], longest: float):
        self.longest, self.pages = longest, []
        self.computed = 0  # products of queries and vectors that no stored distance could avoid
        for r in rows:
            vectors = np.frombuffer(r["vectors"]).reshape(len(r["ids"]) + 1, -1)
            self.pages.append((np.array(r["ids"]), vectors[0], vectors[1:, :-1], np.frombuffer(r["near"])))
        self.root_distance = np.array([r["root_distance"] for r in rows])
        self.radius = np.array([r["radius"] for r in rows])
        first = int(self.root_distance.argmin())
        self.root = self.pages[first][1]

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of the k best for each query but itself, ties going to the smaller id."""
        length = (queries * queries).sum(1) + self.longest
        apart = lambda products: np.sqrt(np.maximum(length[:, None] - 2 * products, 0))
        # the k best so far, in the order of the result, so that memory doesn't grow with what ties
        best, which = np.full((len(ids), k), -np.inf), np.full((len(ids), k), -1)
        slack = 1e-6 * np.sqrt(length + 1)  # rounding must not hide a tie
        reach = np.full(len(ids), np.inf)
        bound = np.abs(apart(queries @ self.root[None, :-1].T) - self.root_distance) - self.radius
        for p in np.argsort(bound.min(0)):
            asks = np.flatnonzero(bound[:, p] <= reach)
            if not len(asks):
                continue
            members, routing, vectors, near = self.pages[p]
            to = np.sqrt(np.maximum(length[asks] - 2 * (queries[asks] @ routing[:-1]), 0))
            closest = to - self.radius[p] <= reach[asks]
            asks, to = asks[closest], to[closest]
            may = (np.abs(to[:, None] - near) <= reach[asks][:, None]).any(0)
            if not len(asks) or not may.any():
                continue
            scores = queries[asks] @ vectors[may].T
            self.computed += scores.size
            scores[ids[asks][:, None] == members[may]] = -np.inf
            better = ((scores >= best[asks, -1:]) & (scores > -np.inf)).any(1)
            asks = asks[better]
            scores = np.concatenate([best[asks], scores[better]], 1)
            names = np.concatenate([which[asks], np.broadcast_to(members[may], (len(asks), may.sum()))], 1)
            order = np.lexsort((names, -scores), axis=1)[:, :k]
            best[asks], which[asks] = np.take_along_axis(scores, order, 1), np.take_along_axis(names, order, 1)
            last = best[asks, -1]
            reach[asks] = np.where(last > -np.inf, np.sqrt(np.maximum(length[asks] - 2 * np.maximum(last, -1e300), 0)) + slack[asks], np.inf)
        query, place = np.nonzero(best > -np.inf)
        return ids[query], which[query, place], best[query, place].astype(np.int64)


def largest_products(vectors: DataFrame, key: str, vector: str, is_query: F.Column, k: int) -> DataFrame:
    """For every row that ``is_query`` marks, its k vectors with the largest inner products: (query_id, rank, vec_id, score).

    ``vector`` holds whole numbers whose products sum to less than 2**53. All rows but the query's own are
    candidates, ties go to the smaller ``key``, and fewer candidates give fewer rows. Rows whose key or
    vector is null take no part, and neither do vectors with null components; vectors meet only those of
    their own length. Rows repeated under one key count as that key's own for its query, and are each
    a candidate for others. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = cut_lineage(vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("query"))
                       .filter(F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.exists("v", F.isnull))
                       .withColumn("length", F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)), "vectors")
    count, longest = rows.agg(F.count("*"), F.coalesce(F.max("length"), F.lit(0.0))).head()
    shards = max(spark.sparkContext.defaultParallelism, -(-count // SHARD))
    name = lambda n: F.concat_ws("/", F.size("v"), n)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pages(shard: str, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids = np.concatenate([p.column("id").to_numpy() for p in parts])
            flat = np.concatenate([p.column("v").flatten().to_numpy() for p in parts])
            return pa.RecordBatch.from_pylist([{"shard": shard} | page for page in build_pages(ids, flat.reshape(len(ids), -1), longest)])

        now, parts = None, []
        for shard, part in _shards(batches):
            if shard != now and parts:
                yield pages(now, parts)
                parts = []
            now = shard
            parts.append(part)
        if parts:
            yield pages(now, parts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, pages, tree = None, [], None
        for shard, part in _shards(batches):
            if shard != now:
                now, pages, tree = shard, [], None
            asking = part.column("query").to_numpy(zero_copy_only=False)
            pages += part.filter(pa.array(~asking)).to_pylist()
            asks = part.filter(pa.array(asking))
            if len(asks) and pages:
                tree = tree or Tree(pages, longest)
                ids = asks.column("ids").flatten().to_numpy()
                wanted = np.frombuffer(b"".join(asks.column("vectors").to_pylist())).reshape(len(ids), -1)
                for a in range(0, len(ids), BLOCK):
                    out = tree.search(ids[a:a + BLOCK], wanted[a:a + BLOCK], k)
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, out)), names=["query_id", "vec_id", "score"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([{"shard": s, "query": True, "ids": [i], "vectors": np.array(v).tobytes()} for s, i, v in zip(*(c.to_pylist() for c in batch.columns))],
                                             schema=fields) if len(batch) else pa.RecordBatch.from_pylist([], schema=fields)

    fields = pa.schema([("shard", pa.string()), ("query", pa.bool_()), ("ids", pa.list_(pa.int64())), ("vectors", pa.binary()),
                        ("near", pa.binary()), ("root_distance", pa.float64()), ("radius", pa.float64())])
    dealt = rows.select(name(F.pmod(F.xxhash64("id"), F.lit(shards))).alias("shard"), "id", "v")
    index = cut_lineage(dealt.repartition(shards, "shard").sortWithinPartitions("shard").mapInArrow(build, _ROWS), "metric-pages")
    queries = rows.filter("query").select(F.explode(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), name)).alias("shard"), "id", "v").mapInArrow(packed, _ROWS)
    best = (index.union(queries).repartition(shards, "shard").sortWithinPartitions("shard", "query")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
