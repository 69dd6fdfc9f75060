"""Ranked text search within each owner's documents (BM25)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.operators.relational import latest_n

#: How soon repeats of a term stop counting, and how much long documents are held back.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def terms(text: Column) -> Column:
    """The runs of letters and digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{Nd}]+"), 0), F.lower)


def search_documents(documents: DataFrame, searches: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best documents of its owner for every search: request_id, rn, note_id, path, score.

    ``documents`` has (note_id, owner_id, path, text), ``searches`` (request_id, owner_id, words array). Only terms that an owner
    searches for leave a document's row, so what is shuffled grows with the hits and not with the texts.
    """
    words = F.array_distinct(F.flatten(F.transform(F.filter("words", F.isnotnull), terms)))
    wanted = searches.select("request_id", "owner_id", F.explode(words).alias("term"))
    owners = wanted.groupBy("owner_id").agg(F.collect_set("term").alias("wanted"))
    found = (documents.join(owners, "owner_id").select("owner_id", "note_id", "path", "wanted", terms(F.col("text")).alias("terms")).filter(F.size("terms") > 0)
             .select("owner_id", "note_id", "path", F.size("terms").alias("len"), F.filter("terms", lambda t: F.array_contains("wanted", t)).alias("hits")))
    totals = found.groupBy("owner_id").agg(F.count("*").alias("n_docs"), F.avg("len").alias("avg"))
    hits = found.select("owner_id", "note_id", "path", "len", F.explode("hits").alias("term")).groupBy("owner_id", "note_id", "path", "len", "term").agg(F.count("*").alias("f"))
    spread = hits.groupBy("owner_id", "term").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.col("n_docs") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("len") / F.col("avg"))
    weighed = (hits.join(spread, ["owner_id", "term"]).join(totals, "owner_id")
               .select("owner_id", "term", "note_id", "path", (rarity * F.col("f") * (SATURATION + 1) / (F.col("f") + norm)).alias("weight")))
    scored = wanted.join(weighed, ["owner_id", "term"]).groupBy("request_id", "note_id", "path").agg(F.sum("weight").alias("score"))
    return latest_n(scored, ["request_id"], [F.round("score", 6).desc(), F.col("note_id")], k).select("request_id", "rn", "note_id", "path", "score")
