"""Pack documents into as few token sequences of one length as possible.

Documents are tokenized and cut to pieces no longer than a sequence. The
pieces are then packed by a grouping genetic algorithm: an individual is a
whole packing, crossover hands well-filled sequences of one parent over to the
other, drops the sequences that hold a piece twice, and puts the displaced
pieces where they fit best. Pieces are dealt at random into regions of bounded
size; every region evolves on several islands, each a Spark group of its own,
and each island's best packing migrates to the next island between epochs. The
poorly filled sequences of all regions are packed once more together.
"""

from __future__ import annotations

import json
import random
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quire.llm.ragged import slices
from quire.llm.token_counts import WORD_PATTERN, byte_letters
from quire.session import cut_lineage

#: Pieces that one region holds on average.
REGION_PIECES = 8192
#: Islands of each region, epochs between which their best packings migrate, and generations in an epoch.
ISLANDS, EPOCHS, GENERATIONS = 2, 2, 6
#: Packings that an island breeds from.
POPULATION = 4
#: Sequences filled less than this are taken apart and packed again across regions.
WELL_FILLED = 0.98
#: White characters in a row from which a text is encoded by the slower library.
LONG_SPACE = 1 << 18

_LONG_SPACE = re.compile(r"\s{%d}" % LONG_SPACE)


def encoding(tokenizer_path: str) -> tiktoken.Encoding:
    """An encoder that gives the ids of a byte-level BPE file of the ``tokenizers`` library.

    In such a file the ids follow the order of the merges, so they serve as ranks.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = json.load(f)
    byte = {c: b for b, c in enumerate(byte_letters())}
    special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """The ids of texts, by the quick encoder wherever it can take them."""

    def __init__(self, tokenizer_path: str):
        self.path, self.quick, self.patient = tokenizer_path, encoding(tokenizer_path), None

    def ids(self, text: str) -> np.ndarray:
        # the quick encoder's pattern fails on about a million white characters in a row
        if len(text) > LONG_SPACE and _LONG_SPACE.search(text):
            self.patient = self.patient or Tokenizer.from_file(self.path)
            return np.array(self.patient.encode(text, add_special_tokens=False).ids, "<u4")
        return self.quick.encode_to_numpy(text, allowed_special="all")


def token_pieces(df: DataFrame, key: str, text: str, tokenizer_path: str, capacity: int, end_id: int) -> DataFrame:
    """Cut every tokenized text into pieces of at most ``capacity`` ids: (key, piece, start, length, ids_crc32).

    ``end_id`` follows each text's ids, so an empty or null text is one piece of length 1. Only the first
    piece of a longer text may be shorter than ``capacity``. ``ids_crc32`` is taken over the piece's ids as
    little-endian unsigned 32-bit numbers.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_path)
        for batch in batches:
            for rows in slices(batch, "text"):
                out: list[tuple] = []
                for k, t in enumerate(rows.column("text").to_pylist()):
                    ids = np.append(encoder.ids(t or ""), end_id).astype("<u4")
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    starts = [0, *ends[:-1]]
                    out += [(k, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(starts, ends))]
                row, piece, start, length, crc = np.array(out, np.int64).reshape(-1, 5).T
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key").take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(start.copy()),
                     pa.array(length.copy()), pa.array(crc.copy())], names=[key, "piece", "start", "length", "ids_crc32"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{key}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


class Packing:
    """Bins of item numbers, with the room left in each."""

    def __init__(self, sizes: list[int], capacity: int, bins: list[list[int]] = ()):
        self.sizes, self.capacity = sizes, capacity
        self.bins = [list(b) for b in bins]
        self.rooms = [capacity - sum(sizes[i] for i in b) for b in self.bins]

    def put_best(self, items: list[int]) -> "Packing":
        """Add items, largest first, each to the fullest bin that still has room for it."""
        open_bins: dict[int, list[int]] = {}
        rooms = 0  # bit r is set if a bin has r left
        for b, room in enumerate(self.rooms):
            open_bins.setdefault(room, []).append(b)
            rooms |= 1 << room
        for i in sorted(items, key=self.sizes.__getitem__, reverse=True):
            size = self.sizes[i]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                b = open_bins[room].pop()
                if not open_bins[room]:
                    rooms ^= 1 << room
            else:
                room, b = self.capacity, len(self.bins)
                self.bins.append([])
                self.rooms.append(room)
            self.bins[b].append(i)
            self.rooms[b] = room = room - size
            open_bins.setdefault(room, []).append(b)
            rooms |= 1 << room
        return self

    def fitness(self) -> tuple[int, int]:
        """Fewer bins are better; then uneven filling, which leaves usable room in few bins."""
        return -len(self.bins), sum((self.capacity - r) ** 2 for r in self.rooms)


def crossover(host: Packing, donor: Packing, rng: random.Random) -> Packing:
    """The host with some of the donor's best-filled bins; what these displace is put where it fits best."""
    fullest = sorted(range(len(donor.bins)), key=donor.rooms.__getitem__)[:max(1, len(donor.bins) // 2)]
    injected = [donor.bins[b] for b in fullest if rng.random() < 0.5]
    given = {i for b in injected for i in b}
    kept = [b for b in host.bins if given.isdisjoint(b)]
    placed = given.union(*kept)
    return Packing(host.sizes, host.capacity, injected + kept).put_best([i for i in range(len(host.sizes)) if i not in placed])


def evolve(sizes: list[int], capacity: int, elites: list[list[int]], seed: int, generations: int = GENERATIONS) -> list[int]:
    """The bin of every item in the best packing found from the elites given, or from scratch without any."""
    least = -(-sum(sizes) // capacity)
    rng = random.Random(seed)
    people = []
    for elite in elites:
        bins: dict[int, list[int]] = {}
        for i, b in enumerate(elite):
            bins.setdefault(b, []).append(i)
        people.append(Packing(sizes, capacity, list(bins.values())))
    if not people:
        people.append(Packing(sizes, capacity).put_best(list(range(len(sizes)))))
    if len(people[0].bins) > least:
        while len(people) < POPULATION:  # others start from a random half of the items
            some = [i for i in range(len(sizes)) if rng.random() < 0.5]
            people.append(Packing(sizes, capacity).put_best(some).put_best([*set(range(len(sizes))).difference(some)]))
    for _ in range(generations):
        people = sorted(people, key=Packing.fitness, reverse=True)[:POPULATION]
        if len(people[0].bins) <= least:
            break
        people += [crossover(*rng.sample(people, 2), rng) for _ in range(POPULATION)]
    best = max(people, key=Packing.fitness)
    found = [0] * len(sizes)
    for b, items in enumerate(best.bins):
        for i in items:
            found[i] = b
    return found


def _island(capacity: int, epoch: int, last: bool):
    """One epoch on one island. Its packing then goes to itself and to the next island, where it is a guest."""
    def live(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        region, island = int(key[0]), int(key[1])
        rows = rows.sort_values(["guest", "item"], kind="stable")
        own = rows[~rows["guest"]]
        sizes = own["length"].tolist()
        elites = [r["bin"].tolist() for _, r in rows.groupby("guest")] if epoch else []
        own = own.assign(bin=evolve(sizes, capacity, elites, hash((region, island, epoch))))
        return own if last else pd.concat([own, own.assign(guest=True, island=(island + 1) % ISLANDS)])
    return live


def _evolved(pieces: DataFrame, capacity: int, count: int) -> DataFrame:
    """(item, length, region, bin): the best packing over the islands of every region."""
    regions = -(-count // REGION_PIECES)
    rows = pieces.select("item", "length", F.floor(F.rand(11) * regions).cast("int").alias("region"))
    rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"), F.lit(0).alias("bin"), F.lit(False).alias("guest"))
    for epoch in range(EPOCHS):
        rows = rows.groupBy("region", "island").applyInPandas(_island(capacity, epoch, epoch == EPOCHS - 1), rows.schema)
    rows = cut_lineage(rows, "packings")
    best = (rows.groupBy("region", "island").agg(F.max("bin").alias("bins"))
            .groupBy("region").agg(F.min_by("island", F.struct("bins", "island")).alias("island")))
    return rows.join(best, ["region", "island"]).select("item", "length", "region", "bin")


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and a place in it: adds sequence_id and offset.

    ``pieces`` has a column ``length`` of 1 to ``capacity``; it is written once, as its rows are numbered.
    No sequence holds more than ``capacity`` and its pieces lie end to end from 0. Repeated rows are
    packed one by one; an empty table stays empty.
    """
    whole = cut_lineage(pieces.withColumn("item", F.monotonically_increasing_id()), "pieces")
    parts = whole.filter(F.col("length") < capacity).select("item", "length")
    first = cut_lineage(_evolved(parts, capacity, parts.count()), "packed")
    sums = first.groupBy("region", "bin").agg(F.sum("length").alias("filled"))
    loose = sums.filter(F.col("filled") < WELL_FILLED * capacity).select("region", "bin")
    rest = cut_lineage(first.join(loose, ["region", "bin"]).select("item", "length"), "loose")
    again = _evolved(rest, capacity, rest.count())
    number = lambda kind: (F.col("region").cast("long") * 4 + kind) * (1 << 31) + F.col("bin")
    placed = (first.join(loose, ["region", "bin"], "left_anti").select("item", "length", number(0).alias("sequence_id"))
              .union(again.select("item", "length", number(1).alias("sequence_id"))))
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "item").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select("item", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))
    full = whole.filter(F.col("length") == capacity).select("*", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return full.union(whole.filter(F.col("length") < capacity).join(placed, "item").select(full.columns)).drop("item")
