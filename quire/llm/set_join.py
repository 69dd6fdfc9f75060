"""Join documents whose sets of word shingles are nearly equal, exactly, in a way that fits each set's size.

Two sets alike enough share a subset of a certain size. Small sets have few such
subsets, so these are enumerated, and equal subsets are links without
any comparison. Large sets would have too many: they are listed in inverted
lists instead, under as many of their rarest shingles as make sure that two sets
alike enough meet in a list, and the sets of a list are compared. Which sets
are small is decided by what both ways would cost for the sizes at hand.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.bloom import possible_members
from quire.llm.components import components
from quire.llm.ragged import mix, shingle_sets, slices
from quire.llm.set_links import link_buckets
from quire.session import cut_lineage

#: No set larger than this is small. Cost of comparing a set in a list, in rows shuffled.
MOST_SMALL, COMPARED = 48, 16
#: Most sets of a list whose pairs are counted one by one.
SHORT = 8
#: Shingles counted in one part on average, and leading bits of a hash that say where the table of levels has it.
COUNTED, LEVEL_BITS = 1 << 22, 25

_OTHER = np.uint64(0x5851F42D4C957F2D)


def overlap(a: int, b: int, percent: int) -> int:
    """How many elements sets of these sizes must share."""
    return -(-percent * (a + b) // (100 + percent))


def subset_sizes(size: int, largest: int, percent: int) -> list[int]:
    """The sizes of the subsets that a small set enumerates, for all small sets that could be like it."""
    others = range(-(-percent * size // 100), min(largest, 100 * size // percent) + 1)
    return sorted({overlap(size, other, percent) for other in others if overlap(size, other, percent) <= min(size, other)})


def listed(size: int, percent: int) -> int:
    """Under how many of its rarest shingles a set is listed."""
    return size - -(-percent * size // 100) + 1


def largest_small(sizes: dict[int, int], percent: int) -> int:
    """The size up to which enumerating subsets costs least; ``sizes`` counts the sets of each size up to MOST_SMALL."""
    def cost(limit: int) -> int:
        subsets = sum(n * comb(size, c) for size, n in sizes.items() if size <= limit for c in subset_sizes(size, limit, percent))
        return subsets + sum(n * listed(size, percent) * COMPARED for size, n in sizes.items() if 100 * size > percent * limit)
    return min(range(MOST_SMALL + 1), key=lambda limit: (cost(limit), limit))


def _measured(width: int):
    """Each text's set: its size and two sums of its hashes, which tell sets apart."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets, at = shingle_sets(rows.column("text"), width)
                some = np.diff(at) > 0
                sums = [np.where(some, np.add.reduceat(np.append(mix(s), np.uint64(0)), at[:-1]), np.uint64(0)).view(np.int64) for s in (sets, sets ^ _OTHER)]
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("code"), pa.array(np.diff(at)), *map(pa.array, sums)], names=["id", "code", "n", "sum_a", "sum_b"])
    return measure


def _counted(width: int, bits: int):
    """How often shingles occur in a batch, in parts by the first ``bits`` bits of their hashes; of these, the next 32 bits are kept."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingle_sets(rows.column("text"), width)[0] >> np.uint64(32 - bits) for rows in slices(batch, "text")]
            values, n = np.unique(np.concatenate(found) if found else np.zeros(0, np.uint64), return_counts=True)
            parts, starts = np.unique(values >> np.uint64(32), return_index=True)
            values, n = values.astype("<u4"), np.minimum(n, 255).astype(np.uint8)
            spans = list(zip(starts.tolist(), [*starts[1:].tolist(), len(values)]))
            yield pa.RecordBatch.from_arrays([pa.array(parts.astype(np.int64)), *(pa.array([x[a:b].tobytes() for a, b in spans], pa.binary()) for x in (values, n))], names=["part", "values", "n"])
    return count


def _levels(bits: int):
    """Each part's share of the table of levels, two to a byte: the power of two that the commonest shingle of each place reaches, up to 15."""
    def add(part: int, values: list[bytes], counts: list[bytes]) -> pa.RecordBatch:
        found, at = np.unique(np.frombuffer(b"".join(values), "<u4"), return_inverse=True)
        n = np.bincount(at, np.frombuffer(b"".join(counts), np.uint8))
        places, starts = np.unique(found >> np.uint32(32 + bits - LEVEL_BITS), return_index=True)
        share = np.zeros(1 << LEVEL_BITS - bits, np.uint8)
        share[places] = np.minimum(np.log2(np.maximum.reduceat(n, starts)), 15)
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([(share[::2] << 4 | share[1::2]).tobytes()], pa.binary())], names=["part", "levels"])

    def levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, values, counts = None, [], []
        for batch in batches:
            for part, own, n in zip(*(c.to_pylist() for c in batch.columns)):
                if part != now and values:
                    yield add(now, values, counts)
                    values, counts = [], []
                now = part
                values.append(own)
                counts.append(n)
        if values:
            yield add(now, values, counts)
    return levels


def shingle_levels(df: DataFrame, text: str, width: int, total: int) -> np.ndarray:
    """How common shingles are, as a table of 2**LEVEL_BITS levels by the first bits of their hashes.

    All ``total`` shingles are counted, each in the part that its hash names, and every part gives its share of
    the table. So the table has the same size for any number of shingles. Where several share a place, the commonest counts.
    """
    bits = min(LEVEL_BITS - 3, max(8, (total // COUNTED).bit_length()))
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // COUNTED)
    counts = df.select(F.col(text).alias("text")).mapInArrow(_counted(width, bits), "part long, values binary, n binary")
    shares = cut_lineage(counts.repartition(min(parts, 1 << 16), "part").sortWithinPartitions("part").mapInArrow(_levels(bits), "part long, levels binary"), "shingle-levels")
    table = np.zeros(1 << LEVEL_BITS - 1, np.uint8)
    for r in shares.toLocalIterator():
        share = np.frombuffer(r.levels, np.uint8)
        table[r.part * len(share):(r.part + 1) * len(share)] = share
    return table


def _keys(width: int, percent: int, small: int, levels):
    """The subsets of small sets, as their size and two sums of hashes, and the rarest shingles of those that large sets may be like."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = levels.value
        for batch in batches:
            for rows in slices(batch, "text"):
                sets, at = shingle_sets(rows.column("text"), width)
                place = sets >> np.uint64(64 - LEVEL_BITS)
                level = table[place >> np.uint64(1)] >> np.where(place & np.uint64(1), 0, 4).astype(np.uint8) & 15
                subsets, lists = [], []
                for a, b in zip(at.tolist(), at[1:].tolist()):
                    own, n = sets[a:b], b - a
                    found = []
                    if 0 < n <= small:
                        one, other = mix(own).tolist(), mix(own ^ _OTHER).tolist()
                        for c in subset_sizes(n, small, percent):
                            for left in combinations(range(n), n - c):
                                found.append([c, *((sum(x) - sum(x[k] for k in left)) % (1 << 64) - (1 << 63) for x in (one, other))])
                    subsets.append(found)
                    # the rarest come first, those of one level in the order of their hashes
                    lists.append(own[np.argsort(level[a:b], kind="stable")[:listed(n, percent)]].view(np.int64) if n and 100 * n > percent * small else ())
                yield pa.RecordBatch.from_arrays([rows.column("id"), rows.column("code"), pa.array(subsets, pa.list_(pa.list_(pa.int64()))), pa.array(lists, pa.list_(pa.int64()))], names=["id", "code", "subsets", "lists"])
    return keys


def candidates(sets: DataFrame, percent: int) -> DataFrame:
    """(bucket, set): the lists that have several sets; ``sets`` has the columns set, n and lists.

    Short lists are taken apart into pairs, of which those go on that share as many of their listed shingles as sets alike enough do.
    In the common order, of two sets the one whose listed shingles end first has among them all that it shares with the other so far.
    """
    lists = sets.select("set", "n", F.explode("lists").alias("shingle"))
    shared = cut_lineage(lists.groupBy("shingle").agg(F.count("*").alias("members")).filter("members > 1"), "shared-lists")
    lists = cut_lineage(possible_members(lists, shared, "shingle").join(shared, "shingle"), "lists")
    members = lists.filter(F.col("members") <= SHORT).groupBy("shingle").agg(F.sort_array(F.collect_list(F.struct("set", "n"))).alias("sets"))
    one = members.select(F.posexplode("sets").alias("place", "a"), "sets")
    pairs = one.select("a", F.explode(F.slice("sets", F.col("place") + 2, F.lit(SHORT))).alias("b")).groupBy("a", "b").agg(F.count("*").alias("common"))
    needed = F.ceil(percent * (F.col("a.n") + F.col("b.n")) / F.lit(100 + percent)) - F.ceil(percent * F.greatest("a.n", "b.n") / F.lit(100)) + 1
    sized = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    pairs = pairs.filter(sized & (F.col("common") >= needed)).select(F.xxhash64("a.set", "b.set").alias("bucket"), F.explode(F.array("a.set", "b.set")).alias("set"))
    return lists.filter(F.col("members") > SHORT).select(F.col("shingle").alias("bucket"), "set").union(pairs)


def join_similar_sets(df: DataFrame, key: str, text: str, width: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id): the group of every document, joined by links that hold between all pairs alike enough.

    Texts are alike if they share at least ``percent`` per cent of the distinct shingles of ``width`` words that either has; A-Z count
    as lower case, and a text with fewer words is one shingle. No pair is missed. Groups join what is alike directly or through
    others, and are named by their smallest ``key``, a whole number. Texts that are null or without words have no shingles and
    stay alone. Rows of one key with different texts are compared as texts of their own; a null key is a group of its own. An
    empty table gives an empty result.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("code"), F.col(text).alias("text"))
    measured = cut_lineage(rows.mapInArrow(_measured(width), "id long, code long, n long, sum_a long, sum_b long"), "measured")
    classes = measured.filter("n > 0 and id is not null").groupBy("n", "sum_a", "sum_b").agg(F.min(F.struct("id", "code")).alias("first"))
    classes = cut_lineage(classes.select("n", "sum_a", "sum_b", "first.*", F.monotonically_increasing_id().alias("set")), "classes")
    sizes = {r.n: r.sets for r in classes.filter(F.col("n") <= MOST_SMALL).groupBy("n").agg(F.count("*").alias("sets")).collect()}
    total = measured.agg(F.coalesce(F.sum("n"), F.lit(0))).head()[0]
    small, levels = largest_small(sizes, percent), spark.sparkContext.broadcast(shingle_levels(df, text, width, total))
    keys = rows.filter("id is not null").mapInArrow(_keys(width, percent, small, levels), "id long, code long, subsets array<array<long>>, lists array<long>")
    keys = cut_lineage(classes.join(keys.dropDuplicates(["id", "code"]), ["id", "code"]).select("set", "id", "code", "n", "subsets", "lists"), "set-keys")

    # of the sets with an equal subset, the smallest is like each one that is like any other
    subsets = keys.select("set", "n", F.explode("subsets").alias("subset"))
    shared = cut_lineage(subsets.groupBy("subset").agg(F.min(F.struct("n", "set")).alias("first"), F.count("*").alias("sets")).filter("sets > 1").drop("sets"), "shared-subsets")
    enough = (100 + percent) * F.element_at("subset", 1) >= percent * (F.col("n") + F.col("first.n"))
    alike = possible_members(subsets, shared, "subset").join(shared, "subset").filter(enough & (F.col("set") != F.col("first.set")))
    alike = alike.select(F.greatest("set", "first.set").alias("a"), F.least("set", "first.set").alias("b")).distinct()
    links = alike.union(link_buckets(rows, keys.select("set", "id", "code", "n"), candidates(keys, percent), width, percent))

    found = components(links)
    joined = classes.join(found.withColumnRenamed("id", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    first = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = cut_lineage(joined.join(first, "component").select("n", "sum_a", "sum_b", "component_id"), "groups")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return measured.join(named, ["n", "sum_a", "sum_b"], "left").select(F.col("id").alias(key), F.col("n").alias("n_shingles"), own.alias("component_id"))
