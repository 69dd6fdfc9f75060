"""Count a byte-level BPE tokenizer's tokens by merging many words at once.

The words of a batch lie end to end in one array of symbols. In every pass
each word applies its own lowest-ranked pair, wherever it occurs in the word,
and all words do so together; a word is finished when none of its pairs can
merge. Equal words are merged once, so the work follows the number of distinct
words, and a text's count is the sum over its words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.llm.ragged import slices

#: How a byte-level BPE tokenizer cuts text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Counts of words kept between batches, at most this many.
REMEMBERED = 400_000
#: Bytes of text cut into words at once.
TEXT_BYTES = 8 << 20

_NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, take the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does for a byte-level BPE file, special strings included."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.first = np.array([vocab[c] for c in byte_letters()], np.int64)
        self.size = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.cut_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = regex.compile(WORD_PATTERN)
        self.known: dict[str, int] = {}

    def merge_counts(self, words: list[bytes]) -> np.ndarray:
        """How many symbols each word has left once no pair in it can merge."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        left = lengths.copy()
        symbols = self.first[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), lengths)
        while len(symbols) > 1:
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (owner[:-1] == owner[1:]), self.ranks[at], _NONE)
            rank = np.append(rank, _NONE)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(rank, starts)
            merging = (rank == np.repeat(best, sizes)) & (rank != _NONE)
            # in a run of one repeated symbol, pairs that share a symbol can't both merge: take every other one
            runs = np.flatnonzero(merging & ~np.append(False, merging[:-1]))
            if len(runs) < np.count_nonzero(merging):
                place = np.arange(len(merging))
                since = np.zeros(len(merging), np.int64)
                since[runs] = runs
                merging &= (place - np.maximum.accumulate(since)) % 2 == 0
            symbols[merging] = self.merged[rank[merging]]
            keep = ~np.append(False, merging[:-1])
            left -= np.bincount(owner[~keep], minlength=len(left))
            keep &= np.repeat(best != _NONE, sizes)
            symbols, owner = symbols[keep], owner[keep]
        return left

    def pieces(self, text: str) -> tuple[list[str], int]:
        """The words that merge on their own, and the number of special strings between them."""
        if self.cut_special is None or not self.cut_special.search(text):
            return self.words.findall(text), 0
        parts = self.cut_special.split(text)
        return [w for part in parts[::2] for w in self.words.findall(part)], len(parts) // 2

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        cut = [self.pieces(t) for t in texts]
        counts = np.fromiter((n for _, n in cut), np.int64, len(cut))
        words = [w for ws, _ in cut for w in ws]
        distinct = {w: i for i, w in enumerate(dict.fromkeys(words))}
        if distinct:
            each = self.merge_counts([w.encode("utf-8") for w in distinct])
            owner = np.repeat(np.arange(len(cut)), [len(ws) for ws, _ in cut])
            which = np.fromiter(map(distinct.__getitem__, words), np.int64, len(words))
            counts += np.bincount(owner, weights=each[which], minlength=len(counts)).astype(np.int64)
        return counts

    def remembered(self, texts: list[str]) -> np.ndarray:
        """``count`` for short texts that come again and again."""
        new = [t for t in texts if t not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {}
                new = texts
            self.known.update(zip(new, self.count(new).tolist()))
        return np.fromiter(map(self.known.__getitem__, texts), np.int64, len(texts))

    def count_column(self, column: pa.Array) -> np.ndarray:
        """Tokens of each text of a column; null counts as empty.

        A space before a visible character always starts a new word, so texts are cut there and equal
        stretches counted once. Texts with other white space after a space are counted as a whole.
        """
        texts = pc.fill_null(column, "")
        parts = pc.split_pattern(texts, " ")
        ends = parts.offsets.to_numpy().astype(np.int64)
        coded = parts.values.slice(ends[0], ends[-1] - ends[0]).dictionary_encode()
        ends = ends - ends[0]
        stretches, which = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        if not len(which):
            return np.zeros(len(texts), np.int64)
        odd = np.fromiter((not s or s[0].isspace() for s in stretches), bool, len(stretches))
        whole = np.maximum.reduceat(odd[which], ends[:-1])
        each = self.remembered([" " + s for s in stretches])[which]
        each[ends[:-1]] = self.count([stretches[i] for i in which[ends[:-1]]])
        counts = np.add.reduceat(each, ends[:-1])
        at = np.flatnonzero(whole)
        if len(at):
            counts[at] = self.count(texts.take(pa.array(at)).to_pylist())
        return counts


def count_tokens(df: DataFrame, key: str, text: str, tokenizer_path: str) -> DataFrame:
    """Bytes and tokens of every text: (key, n_bytes, n_tokens).

    ``tokenizer_path`` names a byte-level BPE file of the ``tokenizers`` library that every executor can
    read. No special tokens are added; special strings inside a text count as one token each. Null and
    empty texts have 0 bytes and 0 tokens. Repeated rows and null keys each keep their row, an empty
    table gives an empty result, and other columns are neither read nor returned.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(tokenizer_path)
        for batch in batches:
            for rows in slices(batch, "text", TEXT_BYTES):
                size = pc.fill_null(pc.binary_length(rows.column("text")), 0).cast(pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("key"), size, pa.array(counter.count_column(rows.column("text")))],
                    names=[key, "n_bytes", "n_tokens"])

    rows = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(count, f"`{key}` {kind}, n_bytes bigint, n_tokens bigint")
