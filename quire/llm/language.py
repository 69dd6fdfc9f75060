"""Identify a text's language by how briefly each language's statistics encode it.

Prediction by partial matching: for every language a tree of byte contexts up
to ORDER bytes long counts which byte follows. A byte's probability comes from
the longest context seen; a byte not seen there pays the context's escape
probability and is looked up in the next shorter one, without the bytes ruled
out already. With frozen counts each context and byte has one exact code
length, so the trees become a table, and a text's code length is a sum of
lookups. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.ragged import slices, text_bytes

#: Longest context, in bytes.
ORDER = 3
#: About so many documents of each language are learned from, chosen by a hash of their key.
LEARN_DOCUMENTS = 1500
UNDETERMINED = "und"


def contexts(data: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
    """Each byte with the ORDER bytes before it, the nearest first; before a text's start stand zeros."""
    out = [data]
    starts = at[:-1][at[:-1] < len(data)]
    for _ in range(ORDER):
        before = np.empty_like(data)
        before[1:], before[starts] = out[-1][:-1], 0
        out.append(before)
    return out


def count_runs(df: DataFrame, text: str, language: str) -> DataFrame:
    """(language, run, n): how often each run of ORDER + 1 bytes occurs, packed in a number with the last byte lowest."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, at = text_bytes(rows.column("text"))
                owner = rows.column("language").dictionary_encode()
                run = np.repeat(owner.indices.to_numpy().astype(np.int64), np.diff(at)) << 8 * (ORDER + 1)
                for k, byte in enumerate(contexts(data, at)):
                    run |= byte.astype(np.int64) << 8 * k
                run, n = np.unique(run, return_counts=True)
                yield pa.RecordBatch.from_arrays([owner.dictionary.take(pa.array(run >> 8 * (ORDER + 1))), pa.array(run & ((1 << 8 * (ORDER + 1)) - 1)), pa.array(n)],
                                                 names=["language", "run", "n"])

    rows = df.select(F.col(language).alias("language"), F.col(text).alias("text"))
    return rows.mapInArrow(count, "language string, run long, n long").groupBy("language", "run").agg(F.sum("n").alias("n"))


def code_table(contexts_of: np.ndarray, symbols: np.ndarray, n: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Probabilities of every symbol in every context of one length; ``shorter`` has those of each one's next shorter context."""
    counts = np.zeros(shorter.shape)
    np.add.at(counts, (contexts_of, symbols), n)
    seen = counts > 0
    total, kinds = counts.sum(1, keepdims=True), seen.sum(1, keepdims=True)
    left = np.where(seen, 0.0, shorter)
    rest = left.sum(1, keepdims=True)
    escape = np.where(rest > 0, kinds / np.maximum(total + kinds, 1), 0.0)
    known = counts / np.maximum(total, 1) * (1 - escape)
    return np.where(kinds > 0, known + escape * left / np.where(rest > 0, rest, 1), shorter)


class ContextTrees:
    """Code lengths, in bits, of every byte in every context for all languages.

    Bytes that no language has are one symbol, which leaves all comparisons as they are. Contexts of full
    length that no language has use the row of the context one shorter.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        self.languages = sorted(counts)
        runs = np.concatenate([counts[k][0] for k in self.languages])
        used = np.union1d([0], runs & 255)
        self.symbol = np.zeros(256, np.int32)
        self.symbol[used] = np.arange(len(used))
        k = self.width = len(used)
        split = lambda run: [self.symbol[(run >> 8 * i) & 255].astype(np.int64) for i in range(ORDER + 1)]
        longest = np.unique(self._number(split(runs)[1:]))
        self.row = np.arange(k ** ORDER, dtype=np.int32) % k ** (ORDER - 1)
        self.row[longest] = k ** (ORDER - 1) + np.arange(len(longest))
        self.bits = np.empty((k ** (ORDER - 1) + len(longest), k, len(self.languages)), np.float32)
        for i, language in enumerate(self.languages):
            run, n = counts[language]
            last, *before = split(run)
            table = np.full((1, k), 1 / k)
            for order in range(ORDER):
                place = self._number(before[:order])
                table = code_table(place, last, n, table[np.arange(k ** order) % len(table)])
            full = code_table(np.searchsorted(longest, self._number(before)), last, n, table[longest % len(table)])
            self.bits[:len(table), :, i] = -np.log2(table)
            self.bits[len(table):, :, i] = -np.log2(full)
        self.bits = self.bits.reshape(-1, len(self.languages))

    def _number(self, before: list[np.ndarray]) -> np.ndarray:
        """Contexts as numbers whose remainder by a power of the width is the shorter context."""
        place = np.zeros(1, np.int64)
        for i, symbols in enumerate(before):
            place = place + symbols * self.width ** i
        return place

    def code_lengths(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Bits that each language takes for each text."""
        out = np.zeros((len(at) - 1, len(self.languages)))
        if len(data):
            last, *before = contexts(self.symbol[data], at)
            place = before[0]
            for i in range(1, ORDER):
                place = place + before[i] * self.width ** i
            bits = self.bits[self.row[place] * self.width + last]
            full = np.flatnonzero(np.diff(at))
            out[full] = np.add.reduceat(bits, at[full], axis=0, dtype=np.float64)
        return out


def learn(df: DataFrame, key: str, text: str, language: str, documents: int = LEARN_DOCUMENTS) -> ContextTrees | None:
    """Trees for all languages of ``df``'s labelled rows, or None without any.

    At most about ``documents`` rows of each language are read, so what reaches the driver is bounded.
    """
    rows = df.filter(F.col(language).isNotNull() & F.col(text).isNotNull() & (F.length(text) > 0))
    have = rows.groupBy(F.col(language).alias("_language")).count().collect()
    if not have:
        return None
    place = F.pmod(F.xxhash64(F.lit("learn"), F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*(F.lit(x) for r in have for x in (r[0], min(1.0, documents / r[1]))))
    counts = count_runs(rows.filter(place < F.element_at(share, F.col(language))), text, language).toArrow()
    of = {k: counts.filter(pc.equal(counts["language"], k)) for k in pc.unique(counts["language"]).to_pylist()}
    return ContextTrees({k: (t["run"].to_numpy(), t["n"].to_numpy()) for k, t in of.items()}) if of else None


def identify_languages(df: DataFrame, text: str, trees: ContextTrees | None) -> DataFrame:
    """``df`` with lang_pred and score: the language with the shortest code, and its probability if all are equally likely.

    Texts that are null or have no letter are ``und`` with score 0, as is every text if nothing was learned.
    Rows are judged one by one, so repeated rows agree and an empty table stays empty. Columns of ``df``
    with the new names are replaced.
    """
    sent = df.sparkSession.sparkContext.broadcast(trees)

    def judge(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        trees = sent.value
        letters = pc.fill_null(pc.match_substring_regex(texts, r"\pL"), False).to_numpy(zero_copy_only=False)
        if trees is None:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        bits = trees.code_lengths(*text_bytes(texts))
        score = 1 / np.exp2(bits.min(1, keepdims=True) - bits).sum(1)
        names = np.array(trees.languages, object)[bits.argmin(1)]
        return np.where(letters, names, UNDETERMINED), np.where(letters, score, 0.0)

    @F.arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], names=["text"])
        found = [judge(rows.column("text")) for rows in slices(batch, "text")]
        names, scores = (np.concatenate(c) for c in zip(*found)) if found else ([], [])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["lang_pred", "score"])

    judged = df.drop("lang_pred", "score").withColumn("_judged", identify(F.col(text)))
    return judged.select(*(c for c in judged.columns if c != "_judged"), "_judged.lang_pred", "_judged.score")
