"""The operators applied to whole tables, one function per job taking (spark, root)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm import (centroids, language, main_text, metric_search, mixture, near_duplicates, packing, prefix_trie, set_join,
                       sketches, token_counts, url_rules, web_archive)
from quire.sources.tables import read_table

#: Length of a training sequence, and the id that ends each document in it.
SEQUENCE_TOKENS, END_ID = 1024, 2
#: Documents with more tokens than this are marked.
LONG_DOCUMENT = 512
#: Weights that sources take in turn, the mixture's size as a share of all words, and the most epochs of a source.
WEIGHTS, SHARE, EPOCHS = [5.0, 2.0, 1.0], 1.5, 2.0
#: Which parts of the web are crawled: host, path and verdict.
CRAWL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors most like each fiftieth one, by the inner product of their components in steps of 1/256."""
    rows = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite).select("vec_id", F.transform("v", lambda x: F.floor(256 * x)).alias("v"))
    return metric_search.largest_products(rows, "vec_id", "v", F.col("vec_id") % 50 == 0, 5)


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than the limit."""
    counts = token_counts.count_tokens(read_table(spark, root, "documents"), "doc_id", "text", tokenizer_path())
    return counts.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, read every record back, and describe it."""
    index = web_archive.write_archives(read_table(spark, root, "pages"), "page_id", "url", "html")
    return web_archive.read_records(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents"), "doc_id", "text", 3, 85)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into training sequences."""
    pieces = packing.token_pieces(read_table(spark, root, "documents"), "doc_id", "text", tokenizer_path(), SEQUENCE_TOKENS, END_ID)
    return packing.pack(pieces, SEQUENCE_TOKENS)


def held_out() -> F.Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, root, "documents")
    trees = language.learn(docs.filter(~held_out()), "doc_id", "text", "lang")
    return language.identify_languages(docs.select("doc_id", "text", held_out().alias("held_out")), "text", trees).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read_table(spark, root, "pages"), "page_id", "url", "html")


def crawl_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the crawl rules allow or block each page's URL, and by which rule."""
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), "url", rules).drop("url")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return mixture.mix_sources(docs, "doc_id", "source", mixture.words("text"), WEIGHTS, SHARE, EPOCHS).drop("text", "source")


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint every document and an edited version of it, and compare them."""
    return sketches.fingerprint_documents(read_table(spark, root, "documents"), "doc_id", "text")


def similar_sets(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents joined by all links between those that share 90 per cent of their three-word shingles."""
    return set_join.join_similar_sets(read_table(spark, root, "documents"), "doc_id", "text", 3, 90)


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Eight clusters of all vectors with 64 components, in steps of 1/1024, after ten rounds."""
    rows = read_table(spark, root, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.filter(finite).select("vec_id", F.transform("v", lambda x: F.floor(1024 * x)).alias("v"))
    start = F.sha2(F.concat(F.lit("3:"), F.col("vec_id").cast("string")), 256)
    assigned, clusters = centroids.cluster_vectors(rows, "vec_id", "v", 64, start, 8, 10)
    whole = F.sum("inertia").over(Window.partitionBy(F.lit(0)))  # over eight rows
    told = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), whole.alias("inertia"), F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(told), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def conversation_nodes(turns: DataFrame) -> DataFrame:
    """The trie of conversations' beginnings, given as (conv_id, place, role, text), with what storing each beginning once saves."""
    nodes, ends = prefix_trie.build_trie(turns, "conv_id", "place", ["role", "text"], "text")
    ended = prefix_trie.digest_members(ends, "conv_id")
    return (nodes.join(ended, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
