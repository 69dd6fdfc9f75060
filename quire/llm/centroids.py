"""Cluster whole-number vectors around centroids, with exact products that are only ever corrected.

Every vector keeps its inner product with each centroid. When a centroid moves,
only the components that changed matter: their changes times the vector's
components are added to the product. With the squared lengths this gives the
exact squared distances, and the nearest centroid, without multiplying vectors
and centroids anew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.session import discard, fresh_path


def _wide(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)), pa.array(values.ravel()))


def _moved(changes: np.ndarray, lengths: np.ndarray, width: int):
    """Correct all products by the centroids' changes and assign every vector to the nearest one."""
    parts = [(k, np.flatnonzero(change)) for k, change in enumerate(changes) if change.any()]

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, products = _wide(batch.column("v"), width), _wide(batch.column("products"), len(changes)).copy()
            for k, at in parts:
                products[:, k] += vectors[:, at] @ changes[k, at]
            distances = lengths - 2 * products
            nearest = distances.argmin(1)  # the first of equals
            distance = distances[np.arange(len(nearest)), nearest] + (vectors * vectors).sum(1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), _lists(products), pa.array(nearest.astype(np.int32)), pa.array(distance)],
                                             names=["id", "v", "products", "cluster", "distance"])
    return move


def _sums(count: int, width: int):
    """Number and component sums of each cluster's vectors in a partition."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)
        for batch in batches:
            cluster = batch.column("cluster").to_numpy()
            vectors = _wide(batch.column("v"), width)
            for k in np.unique(cluster):
                own = vectors[cluster == k]
                sums[k, 0] += len(own)
                sums[k, 1:] += own.sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count, dtype=np.int32)), _lists(sums)], names=["cluster", "sums"])
    return add


def cluster_vectors(vectors: DataFrame, key: str, vector: str, width: int, start: Column, count: int, rounds: int) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``count`` centroids: (key, cluster, distance), and (cluster, centroid, members, inertia) of each.

    ``vector`` holds ``width`` whole numbers below 2**26 in size; rows whose vector is null, of another length or
    holds a null take no part. The centroids start as the vectors with the smallest values of ``start``, of equal ones
    those with the smallest ``key``, and there are fewer centroids if there are fewer vectors. In each round
    every vector goes to the nearest centroid, the first of equally near ones, and every centroid with vectors moves to
    the floor of their mean; after the last round vectors are assigned once more. Distances are squared. Repeated rows
    and null keys are assigned like all others, and empty tables give empty results.

    The table of products is written anew in each round and the one before it removed, so that at most two exist and a lost
    executor repeats one round only. What reaches the driver are ``count`` times ``width`` sums.
    """
    spark = vectors.sparkSession
    usable = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) == width) & ~F.exists(vector, F.isnull))
    own = F.col(vector).cast("array<long>").alias("v")
    first = usable.orderBy(start, key).limit(count).select(own).collect()
    count = len(first)
    centroids, changes = np.array([r.v for r in first], np.int64).reshape(count, width), np.zeros((count, width), np.int64)
    kind = usable.schema[key].dataType.simpleString()
    rows = usable.select(F.col(key).alias("id"), own, F.array_repeat(F.lit(0).cast("long"), count).alias("products"))
    if not count:
        return (rows.select(F.col("id").alias(key), F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
                spark.createDataFrame([], "cluster int, centroid array<long>, members long, inertia long"))
    changes, path = centroids, None
    for done in range(rounds + 1):
        before, path = path, fresh_path(spark, "products")
        moved = _moved(changes, (centroids * centroids).sum(1), width)
        rows.mapInArrow(moved, f"id {kind}, v array<long>, products array<long>, cluster int, distance long").write.parquet(path)
        rows = spark.read.parquet(path)
        if before:
            discard(spark, before)
        if done == rounds:
            break
        sums = (rows.select("cluster", "v").mapInArrow(_sums(count, width), "cluster int, sums array<long>")
                .select("cluster", F.posexplode("sums").alias("place", "value")).groupBy("cluster", "place").agg(F.sum("value").alias("value")))
        total = np.zeros((count, width + 1), np.int64)
        for r in sums.collect():
            total[r.cluster, r.place] = r.value
        new = np.where(total[:, :1] > 0, total[:, 1:] // np.maximum(total[:, :1], 1), centroids)
        changes, centroids = new - centroids, new
        if not changes.any():
            break  # all further rounds would give the same
    inertia = {r.cluster: (r.members, r.inertia) for r in rows.groupBy("cluster").agg(F.count("*").alias("members"), F.sum("distance").alias("inertia")).collect()}
    clusters = [(k, c, *inertia.get(k, (0, 0))) for k, c in enumerate(centroids.tolist())]
    return (rows.select(F.col("id").alias(key), "cluster", "distance"),
            spark.createDataFrame(clusters, "cluster int, centroid array<long>, members long, inertia long"))
