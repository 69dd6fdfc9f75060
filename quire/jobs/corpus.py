"""Corpus jobs over program-day and transcript notes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import corpus as C
from quire.session import cut_lineage, fresh_path
from quire.sources.tables import read_table, vault_notes
from quire.sources.vault import scan_notes


def program_notes(spark, root):
    """Program-day notes of every workout program, one row per note."""
    return vault_notes(spark, root, prefix="program_")


def transcript_notes(spark, root):
    """Transcript notes, one row per note."""
    return vault_notes(spark, root, collections=["transcripts"])


def document_blocks(spark: SparkSession, root: str) -> DataFrame:
    """Program-day notes as typed blocks (headings, numbered items, bullets with nesting, paragraphs)."""
    return C.document_blocks(program_notes(spark, root))


def block_tree_depth(spark: SparkSession, root: str) -> DataFrame:
    """Root bullet, depth and line path of every bullet in the program-day notes."""
    return C.block_tree_depth(program_notes(spark, root))


def batches(spark: SparkSession, root: str) -> DataFrame:
    """Each program day's top-level blocks in ordered batches of 100."""
    return C.publish_batches(program_notes(spark, root))


def publish_batches(spark: SparkSession, root: str) -> DataFrame:
    """The outbox written keyed by (note_id, batch_no) to a new path, and read back."""
    return spark.read.parquet(write_outbox(spark, root))


def write_outbox(spark: SparkSession, root: str, outbox_path: str | None = None) -> str:
    """Write the next outbox snapshot keyed by (note_id, batch_no) to a new path.

    Notes published again replace all their earlier batches; the previous
    snapshot (if given) is read, never overwritten.
    """
    new = batches(spark, root)
    nxt = C.replace_batches(spark.read.parquet(outbox_path), new) if outbox_path else new
    out = fresh_path(spark, "outbox")
    nxt.repartition("note_id").sortWithinPartitions("note_id", "batch_no").write.parquet(out)
    return out


def span_table(spark: SparkSession, root: str) -> DataFrame:
    """Transcript lines as flat blocks split into bold, italic and plain spans."""
    return C.span_table(transcript_notes(spark, root))


def plain_text_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Transcripts without front matter, header lines or Markdown marks."""
    return C.plain_text_corpus(transcript_notes(spark, root))


def chunk_documents(spark: SparkSession, root: str) -> DataFrame:
    """Plain transcript text cut into 1,990-character chunks with no overlap."""
    return C.chunk_documents(C.plain_text_corpus(transcript_notes(spark, root)))


def header_fields(spark: SparkSession, root: str) -> DataFrame:
    """Bold-labelled header fields (title, URL, speaker, series, passages) of each transcript."""
    notes = vault_notes(spark, root, collections=["transcripts"], dedup=False)
    return C.header_fields(notes).dropDuplicates(["note_id"])


def resolve_references(spark: SparkSession, root: str) -> DataFrame:
    """Each transcript's main book-and-chapter reference from its opening text."""
    notes = vault_notes(spark, root, collections=["transcripts"], dedup=False)
    return C.resolve_references(notes).dropDuplicates(["note_id"])


def split_sections(spark: SparkSession, root: str) -> DataFrame:
    """The main-point sections and conclusion of each transcript, in text order."""
    return C.split_sections(transcript_notes(spark, root))


def running_context(spark: SparkSession, root: str) -> DataFrame:
    """For every transcript section, the text of all sections before it."""
    return C.running_context(transcript_notes(spark, root))


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """Each transcript rewritten under a standard title, URL, series, speaker and reference header."""
    return C.normalize_headers(transcript_notes(spark, root))


def lost_references(spark: SparkSession, root: str) -> DataFrame:
    """Book-and-chapter references a lesson's draft has and its edited text lost."""
    return C.lost_references(read_table(spark, root, "lessons"))


def order_series(spark: SparkSession, root: str) -> DataFrame:
    """Each program's day notes in day order with display titles."""
    return C.order_series(program_notes(spark, root))


def audit(spark: SparkSession, root: str) -> DataFrame:
    """The audit rows, with note copies removed from the (small) results rather than the texts."""
    return C.completeness_audit(vault_notes(spark, root, prefix="program_", dedup=False)).dropDuplicates(["note_id"])


def completeness_audit(spark: SparkSession, root: str) -> DataFrame:
    """Status of every program-day note's workout-plan section, with detail and preview."""
    return audit(spark, root)


def completeness_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Complete and incomplete program-day notes per program and overall."""
    return C.completeness_rollup(audit(spark, root))


def workout_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """One Markdown audit report per program, written to a new path and read back."""
    return cut_lineage(C.workout_audit_report(audit(spark, root)), "audit-reports")


def passage_index(spark: SparkSession, root: str, dictionary: DataFrame | None = None) -> DataFrame:
    """All notes on every chapter, found by the caller's dictionary (alias, code), by default that of the library."""
    if dictionary is None:
        dictionary = spark.createDataFrame([(alias, code) for alias, _, code in C._aliases()], "alias string, code string")
    return C.passage_index(scan_notes(vault_notes(spark, root)), dictionary)
