"""Batch enrichment of table rows by a caller-supplied function, and rule-based labelling.

``enrich_rows`` runs the function over Arrow batches in ``mapInPandas``; the
function receives a list of input texts and returns one reply text per
input. Transient errors are retried with doubling waits; a batch that still
fails is halved until only the texts at fault have no reply, and the fallback struct fills in for them.
Replies are parsed with ``from_json`` on the JVM side after the Python step.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.shipping import ship_module
from quire.functions.text import count_words
from quire.session import cut_lineage
from quire.sources.state import SavedTables

TRANSIENT = (TimeoutError, ConnectionError)
WAITS = (1, 2, 4, 8)


def call_with_retry(fn, texts, transient=TRANSIENT, waits=WAITS, sleep=time.sleep):
    """(reply, error) of each text. Transient errors are retried: five tries in all, waiting 1, 2, 4 and 8 seconds.

    A batch that fails for good is halved until the texts that make it fail stand alone, so that these cost no other replies.
    """
    error = None
    for wait in (*waits, None):
        try:
            replies = list(fn(texts))
            if len(replies) == len(texts):
                return [(r, None) for r in replies]
            error = f"ValueError: {len(replies)} replies to {len(texts)} texts"
            break
        except transient as e:
            error = f"{type(e).__name__}: {e}"
            if wait is not None:
                sleep(wait)
        except Exception as e:
            error = f"{type(e).__name__}: {e}"
            break
    if len(texts) < 2:
        return [(None, error)] * len(texts)
    half = len(texts) // 2
    # a service that is down has had its waits; its halves get one more try without any
    waits = waits if not error.startswith(tuple(t.__name__ for t in transient)) else ()
    return [x for part in (texts[:half], texts[half:]) for x in call_with_retry(fn, part, transient, waits, sleep)]


def _apply(fn, input_col, key_cols, waits, size):
    def run(batches):
        for pdf in batches:
            for a in range(0, len(pdf), size):
                part = pdf.iloc[a:a + size]
                texts = ["" if t is None else str(t) for t in part[input_col].tolist()]
                out = part[list(key_cols)].copy()
                out["reply"], out["error"] = (pd.Series(x, index=out.index, dtype="object") for x in zip(*call_with_retry(fn, texts, waits=waits)))
                yield out
    return run


def enrich_rows(df: DataFrame, fn: Callable[[list[str]], list[str]], input_col: str, key_cols: list[str],
                schema: str, fallback: Column | None = None, waits=WAITS, size: int = 100, replies: SavedTables | None = None) -> DataFrame:
    """Rows of ``df`` (keys) with ``result`` parsed from ``fn``'s JSON replies and any ``error``.

    ``fn`` gets at most ``size`` texts at once. Code fences around a reply are removed before parsing; a reply that does
    not parse, or none, takes ``fallback``. With ``replies``, each distinct text is asked about once, its reply is saved
    under the text's hash, and later runs ask only about texts without one.
    """
    if replies is None:
        answered = _asked(df.select(*key_cols, input_col), fn, input_col, key_cols, waits, size)
    else:
        rows = df.select(*key_cols, F.coalesce(F.col(input_col).cast("string"), F.lit("")).alias("_text")).withColumn("_hash", F.sha2("_text", 256))
        known = replies.with_added("replies", df.sparkSession.createDataFrame([], "_hash string, reply string"))
        new = rows.select("_hash", "_text").join(known, "_hash", "left_anti").dropDuplicates(["_hash"])
        new = cut_lineage(_asked(new, fn, "_text", ["_hash"], waits, size), "replies")
        replies.save(replies=new.filter("error is null").drop("error"))
        answered = rows.drop("_text").join(known.withColumn("error", F.lit(None).cast("string")).unionByName(new), "_hash", "left").drop("_hash")
    body = F.regexp_replace(F.regexp_replace(F.col("reply"), r"^\s*```[a-zA-Z]*\s*", ""), r"\s*```\s*$", "")
    parsed = F.when(F.try_parse_json(body).isNotNull(), F.from_json(body, schema))
    result = F.coalesce(parsed, fallback) if fallback is not None else parsed
    return answered.select(*key_cols, result.alias("result"), "error")


def _asked(rows: DataFrame, fn, input_col: str, key_cols: list[str], waits, size: int) -> DataFrame:
    keys = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name in key_cols)
    return rows.mapInPandas(_apply(fn, input_col, key_cols, waits, size), f"{keys}, reply string, error string")


# Domains for labelling, and the default keyword weights per domain.
DOMAINS = ["lawn", "garden", "food", "theology", "workouts", "health", "technology", "general"]
DOMAIN_KEYWORDS = {
    "lawn": ["lawn", "mow", "mowing", "turf", "grass", "fertilizer", "weeds", "sod"],
    "garden": ["garden", "seed", "seeds", "plant", "plants", "compost", "soil", "bloom"],
    "food": ["recipe", "cook", "cooking", "kitchen", "bake", "meal", "dinner", "sauce"],
    "theology": ["scripture", "gospel", "faith", "sermon", "church", "prayer", "chapter", "verse"],
    "workouts": ["workout", "exercise", "reps", "squat", "hiit", "cardio", "strength", "sets"],
    "health": ["sleep", "health", "doctor", "nutrition", "stress", "blood", "habit", "recovery"],
    "technology": ["software", "code", "programming", "computer", "model", "data", "app", "ai"],
}


def label_documents(parsed: DataFrame, keywords: dict[str, list[str]] | None = None,
                    min_words: int = 20, max_words: int = 2000) -> DataFrame:
    """One domain per parsed note from its body, or its transcript's first 2,000 words.

    The default scorer counts keyword hits per domain over lower-cased word
    tokens; the best-scoring domain wins (ties by domain order) and a note
    with no hit is ``general``. Tokens are matched against a small literal map
    inside each row, so no token table is shuffled.
    """
    kw = keywords or DOMAIN_KEYWORDS
    body_words = count_words(F.col("content"))
    source = F.when(body_words >= min_words, F.col("content")).otherwise(
        F.array_join(F.slice(F.split(F.trim(F.coalesce("transcript", F.lit(""))), r"(?U)\s+"), 1, max_words), " "))
    tokens = F.split(F.lower(F.regexp_replace(source, r"(?U)[^\w\s]", " ")), r"(?U)\s+")
    m = F.create_map(*[x for d, ws in kw.items() for w in ws for x in (F.lit(w), F.lit(d))])
    hits = F.filter(F.transform(tokens, lambda t: F.try_element_at(m, t)), lambda d: d.isNotNull())
    order = [d for d in DOMAINS if d in kw]

    def is_domain(d):
        return lambda h: h == d

    scores = F.array(*[F.struct(F.size(F.filter(F.col("_hits"), is_domain(d))).alias("n"),
                                F.lit(-i).alias("o"), F.lit(d).alias("d")) for i, d in enumerate(order)])
    best = F.array_max(F.col("_scores"))
    label = F.when(best["n"] > 0, best["d"]).otherwise(F.lit("general"))
    return (parsed.withColumn("_hits", hits).withColumn("_scores", scores)
            .withColumn("domain", F.when(label.isin(DOMAINS), label).otherwise("general"))
            .drop("_hits", "_scores"))


ship_module(__name__)
