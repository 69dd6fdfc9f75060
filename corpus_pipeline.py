"""From a table of documents to packed training sequences, in four stages.

Each stage takes (spark, docs, root) and works on all documents that the one
before it kept; every result is written as Parquet and read back for the next.
All stages but the last return the columns of the table ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm import jobs, language, mixture, near_duplicates, packing
from quire.session import cut_lineage
from quire.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are in no language: those without any letter, or without text."""
    trees = language.learn(docs, "doc_id", "text", "lang")
    judged = language.identify_languages(docs, "text", trees)
    # without labelled documents nothing can be told apart, and only texts without letters go
    known = F.col("lang_pred") != language.UNDETERMINED if trees else F.coalesce(F.col("text").rlike(r"\pL"), F.lit(False))
    return judged.filter(known).select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of each repeated row."""
    groups = near_duplicates.group_near_duplicates(docs, "doc_id", "text")
    # one id may stand for several texts
    dropped = groups.filter("not kept").select("doc_id", "text_hash").distinct()
    kept = docs.withColumn("text_hash", F.xxhash64("text")).join(dropped, ["doc_id", "text_hash"], "left_anti")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or thin out each source's documents, always whole, until the sources stand in the weights wanted."""
    # with the text in the key, documents without an id or with the same one are chosen one by one
    taken = mixture.mix_sources(docs, F.struct("doc_id", "text"), "source", mixture.words("text"), jobs.WEIGHTS, jobs.SHARE, jobs.EPOCHS, whole=True)
    return mixture.repeat_documents(taken, "text", docs.columns).withColumn("n_chars", F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pack the documents into training sequences: where each piece of each document goes."""
    pieces = packing.token_pieces(docs, "doc_id", "text", jobs.tokenizer_path(), jobs.SEQUENCE_TOKENS, jobs.END_ID)
    return packing.pack(pieces, jobs.SEQUENCE_TOKENS)


STAGES = [("identify languages", identified), ("remove near duplicates", distinct), ("mix sources", mixed), ("pack sequences", packed)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after another."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
