"""Vault jobs: each reads the source tables under ``root`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.session import fresh_path
from quire.sources import vault as V
from quire.sources.markdown import read_folder
from quire.sources.tables import vault_notes

AS_OF = "2026-07-01"


def scan_notes(spark: SparkSession, root: str) -> DataFrame:
    """One row per vault file with collection, name, stem and LF-only text."""
    return V.scan_notes(vault_notes(spark, root))


def frontmatter_table(spark: SparkSession, root: str) -> DataFrame:
    """Every note's front matter as typed key-value rows."""
    return V.frontmatter_table(vault_notes(spark, root))


def recipe_notes(spark: SparkSession, root: str) -> DataFrame:
    """Recipe notes, one row per note."""
    return vault_notes(spark, root, collections=["recipes"])


def recipe_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Typed recipe table of the tagged recipe notes."""
    return V.recipe_catalog(recipe_notes(spark, root))


def supply(spark: SparkSession, root: str) -> DataFrame:
    """Each household's supply rows (name, schedule, kind).

    The latest note per owner is picked by a window, so copies of a note need no separate removal.
    """
    return V.supply_table(vault_notes(spark, root, collections=["supply"], filename="last_order.md", dedup=False))


def depleted(spark: SparkSession, root: str) -> DataFrame:
    """Proteins each household recorded as running out early (the result is distinct, so copies vanish)."""
    return V.depleted_supplies(vault_notes(spark, root, collections=["supply"], filename="next_order_notes.md",
                                           dedup=False))


def supply_table(spark: SparkSession, root: str) -> DataFrame:
    """Each household's supply rows (name, schedule, kind)."""
    return supply(spark, root)


def depleted_supplies(spark: SparkSession, root: str) -> DataFrame:
    """Proteins each household recorded as running out early."""
    return depleted(spark, root)


def available_supply(spark: SparkSession, root: str) -> DataFrame:
    """Supplied proteins minus depleted ones, per household."""
    return V.available_supply(supply(spark, root), depleted(spark, root))


def pantry(spark: SparkSession, root: str) -> DataFrame:
    """Each household's weekly staples and always-on-hand items."""
    return V.pantry_items(vault_notes(spark, root, collections=["pantry"]))


def pantry_items(spark: SparkSession, root: str) -> DataFrame:
    """Each household's weekly staples and always-on-hand items."""
    return pantry(spark, root)


def raw_notes(spark: SparkSession, root: str, collections=("raw", "inbox")) -> DataFrame:
    """Raw and inbox notes, one row per note."""
    return vault_notes(spark, root, collections=list(collections))


def raw_document_table(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Raw and inbox notes parsed into title, date, source, body, summary and transcript.

    Notes without front matter are written to a new quarantine path with reason ``no_frontmatter``.
    """
    from quire.session import fresh_path
    notes = raw_notes(spark, root)
    V.raw_document_rejects(notes).write.mode("errorifexists").parquet(fresh_path(spark, "raw-quarantine"))
    return V.raw_document_table(notes, as_of)


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every vault row whose path occurs more than once, with the count."""
    from quire.operators.relational import duplicate_rows as dup
    from quire.sources.tables import read_table
    return dup(read_table(spark, root, "vault_notes").select("note_id", "path"), ["path"])


def import_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The Markdown files of a folder as a table that other jobs can read, written to a new path."""
    out = fresh_path(spark, "imported-notes")
    read_folder(spark, folder).write.parquet(out)
    return spark.read.parquet(out).select("path", "collection", "filename", "stem", "text", "n_bytes")
