"""Group near-duplicate documents by the word shingles they share.

Every text gets a SuperMinHash signature, cut into bands. Texts with the same
shingles are one class, of which only the first goes on. Classes that share a
band may be alike; such candidates are compared on their full shingle sets, and
those alike enough are linked and grouped by union-find.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.components import components
from quire.llm.ragged import mix, shingle_sets, slices
from quire.llm.set_links import link_buckets
from quire.llm.super_min_hash import signatures
from quire.session import cut_lineage

#: Slots of a band, and the chance that a pair just alike enough shares no band.
BAND_SLOTS, MISSED = 4, 1e-5


def bands_for(percent: int) -> int:
    """How many bands a signature needs."""
    return math.ceil(math.log(MISSED) / math.log(1 - (percent / 100) ** BAND_SLOTS))


def _signatures(width: int, bands: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets, at = shingle_sets(rows.column("text"), width)
                slots = signatures(sets, at, bands * BAND_SLOTS).reshape(-1, bands, BAND_SLOTS)
                keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), slots.shape[:2])
                for k in range(BAND_SLOTS):
                    keys = mix(keys + slots[:, :, k])
                full = np.append(mix(sets), np.uint64(0)), np.append(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), np.uint64(0))
                some = np.diff(at) > 0
                sums = [np.where(some, np.add.reduceat(f, at[:-1]), np.uint64(0)).view(np.int64) for f in full]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("id"), rows.column("code"), pa.array(np.diff(at)), *map(pa.array, sums),
                     pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands, dtype=np.int32)), pa.array(keys.ravel().view(np.int64)))],
                    names=["id", "code", "n", "sum_a", "sum_b", "bands"])
    return sign


def group_near_duplicates(df: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept, text_hash): the group of every document and whether it is the one to keep.

    Texts are alike if they share at least ``percent`` per cent of the distinct shingles of ``width`` words that
    either has; A-Z count as lower case, and a text with fewer words is one shingle. Groups join what is alike
    directly or through others, and are named by their smallest ``key``, a whole number, which is kept. Texts that are null
    or without words have no shingles and stay alone. Rows repeated under one key share its fate, but different texts
    under one key are documents of their own, which ``text_hash``, the xxhash64 of the text, tells apart. A null
    key is a group of its own. An empty table gives an empty result.
    """
    rows = df.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("code"), F.col(text).alias("text"))
    signed = cut_lineage(rows.mapInArrow(_signatures(width, bands_for(percent)), "id long, code long, n long, sum_a long, sum_b long, bands array<long>"), "signatures")
    classes = (signed.filter("n > 0 and id is not null").groupBy("n", "sum_a", "sum_b").agg(F.min(F.struct("id", "code")).alias("first"), F.first("bands").alias("buckets"))
               .select("n", "sum_a", "sum_b", "first.*", "buckets", F.monotonically_increasing_id().alias("set")))
    classes = cut_lineage(classes, "classes")
    found = components(link_buckets(rows, classes, classes.select(F.explode("buckets").alias("bucket"), "set"), width, percent)).withColumnRenamed("id", "set")
    joined = classes.join(found, "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = joined.groupBy("component").agg(F.min(F.struct("id", "code")).alias("first"))
    named = cut_lineage(joined.join(first, "component").select("n", "sum_a", "sum_b", "first"), "groups")
    alone = F.col("first").isNull() | F.col("id").isNull()
    return (signed.drop("bands").join(named, ["n", "sum_a", "sum_b"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
                    (alone | (F.struct("id", "code") == F.col("first"))).alias("kept"), F.col("code").alias("text_hash")))
