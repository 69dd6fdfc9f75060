"""Threshold-scaled sketches: comparable fingerprints of short and long texts.

A text's shingles are all its runs of eight UTF-8 bytes. Each is hashed, and
the sketch keeps every hash below a fixed fraction of the hash range, however
long the text. Sketches therefore merge by union, and estimate how much of a
short text a long one contains as well as how alike two texts are. The
smallest hash is always kept, so a text that isn't empty has a fingerprint.

Estimates rest on about one hash for every 16 different shingles. From 400 bytes
on, some 25 hashes, their standard error is 0.1 at most; it halves with four times
the length. Below 80 bytes, five hashes, they say little: a text may have no hash
under the limit, and its smallest is then missing in the sketch of a longer text
that holds all of it.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.ragged import mix, slices

#: One hash in KEPT is kept, as its upper 48 bits.
KEPT = 16
SHINGLE = 8
_LIMIT = np.uint64((1 << 64) // KEPT)


def sketches(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted sketch of each text; a text shorter than a shingle is one shingle with zeros after it."""
    padded = [t.ljust(SHINGLE, b"\0") if t else t for t in texts]
    data = np.frombuffer(b"".join(padded) + b"\0" * SHINGLE, np.uint8)
    ends = np.cumsum([0, *map(len, padded)])
    n = int(ends[-1])
    hashes = mix(np.ndarray((n,), "<u8", data.tobytes(), strides=(1,)))
    for k in range(1, SHINGLE):  # shingles over the end of a text
        last = ends[1:] - k
        hashes[last[last >= ends[:-1]]] = np.iinfo(np.uint64).max
    at = np.flatnonzero(hashes < _LIMIT)
    bounds = np.searchsorted(at, ends)
    kept = hashes[at] >> np.uint64(16)
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        if a < b:
            own = np.sort(kept[a:b])
            out.append(own[np.append(True, own[1:] != own[:-1])])
        elif texts[i]:
            out.append(hashes[ends[i]:ends[i + 1]].min(keepdims=True) >> np.uint64(16))
        else:
            out.append(kept[:0])
    return out


def shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many hashes two sketches have in common."""
    if not len(a) or not len(b):
        return 0
    at = np.minimum(np.searchsorted(b, a), len(b) - 1)
    return int(np.count_nonzero(b[at] == a))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of all the shingles of two texts that both have; 1 for two empty texts."""
    common = shared(a, b)
    return common / (len(a) + len(b) - common) if len(a) + len(b) else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of a's shingles that b has as well; 1 if a is empty."""
    return shared(a, b) / len(a) if len(a) else 1.0


def to_text(sketch: np.ndarray) -> str:
    """Eight characters for each hash."""
    return base64.urlsafe_b64encode(sketch.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(base64.urlsafe_b64decode(fingerprint), np.uint8).reshape(-1, 6)
    return np.ascontiguousarray(np.pad(raw, ((0, 0), (2, 0)))).view(">u8").ravel().astype(np.uint64)


def with_next(df: DataFrame, key: str, text: str) -> DataFrame:
    """Deal the rows into runs of descending ``key``, each run followed by the first row of the next one.

    Columns: run, ahead (true for that extra row), key, text; each partition holds whole runs in order. The
    run after the last is the first. Only run limits and the largest key of each run are read to the driver.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("at"), F.col(key).alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    limits = rows.agg(F.percentile_approx("at", [i / parts for i in range(1, parts)], 10 * parts)).head()[0] or []
    limits = np.unique(np.array(limits, np.int64))

    @F.pandas_udf("int")
    def run_of(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, at.to_numpy(np.int64)).astype(np.int32))

    heads = sorted(df.select(F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)).cast("long")).alias("at"))
                   .groupBy(run_of("at").alias("run")).agg(F.max("at").alias("at")).collect())
    before = {head.at: heads[(i + 1) % len(heads)].run for i, head in enumerate(heads)}

    @F.pandas_udf("array<int>")
    def runs_of(at: pd.Series) -> pd.Series:
        own = np.searchsorted(limits, at.to_numpy(np.int64))
        return pd.Series([[r, -1 - before[a]] if a in before else [r] for r, a in zip(own.tolist(), at.tolist())])

    dealt = rows.withColumn("to", F.explode(runs_of("at")))
    ahead = F.col("to") < 0
    dealt = dealt.select(F.when(ahead, -1 - F.col("to")).otherwise(F.col("to")).alias("run"), ahead.alias("ahead"), "at", "key", "text")
    return dealt.repartition(parts // 4, "run").sortWithinPartitions("run", "ahead", F.desc("at")).select("run", "ahead", "key", "text")


def fingerprint_documents(df: DataFrame, key: str, text: str) -> DataFrame:
    """Fingerprint every text, and the text edited: its second half replaced by the start of the next one.

    The next text is that of the next smaller ``key``, an integer; after the smallest comes the largest.
    Returns (key, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), the last
    two the likeness of the text's fingerprint to those of the edited and of the next text. Null counts as
    empty; an empty text has an empty fingerprint. Rows of equal key follow each other in any order.
    """
    kind = df.schema[key].dataType.simpleString()

    def compare(run: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
        """All rows but the last, which is only there to follow them."""
        texts = [t for _, t in run]
        edited = [(t[:len(t) - len(t) // 2] + after[:len(t) // 2]).encode("utf-8") for t, after in zip(texts, texts[1:])]
        made = sketches([t.encode("utf-8") for t in texts] + edited)
        own, changed = made[:len(texts)], made[len(texts):]
        columns = {key: pa.array([k for k, _ in run[:-1]], key_type), "n_chars": [len(t) for t in texts[:-1]], "edited_sha256": [hashlib.sha256(e).hexdigest() for e in edited],
                   "fingerprint": list(map(to_text, own[:-1])), "edited_fingerprint": list(map(to_text, changed)),
                   "near_edited": list(map(likeness, own, changed)), "near_next": list(map(likeness, own, own[1:]))}
        return pa.RecordBatch.from_pydict(columns)

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting = None, []
        for batch in batches:
            for rows in slices(batch, "text"):
                for run, ahead, k, t in zip(*(c.to_pylist() for c in rows.columns)):
                    if run != now:
                        now, waiting = run, []
                    if waiting is None:
                        continue  # another row of the next run's first key
                    waiting.append((k, t))
                    if ahead:
                        if len(waiting) > 1:
                            yield compare(waiting, rows.column("key").type)
                        waiting = None
                if waiting is not None and len(waiting) > 1:
                    yield compare(waiting, rows.column("key").type)
                    waiting = waiting[-1:]

    return with_next(df, key, text).mapInArrow(
        fingerprint, f"`{key}` {kind}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
