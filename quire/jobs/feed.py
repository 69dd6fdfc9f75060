"""Feed, caption and forecast jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quire.operators import feed as Fd
from quire.sources.tables import read_table, vault_notes

AS_OF = "2026-07-01"


def feed_items(spark, root):
    """The landed playlist pages."""
    return read_table(spark, root, "feed_items")


def flatten_feed(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """One clean video row per playlist position of each playlist's latest fetch."""
    return Fd.flatten_feed(feed_items(spark, root), as_of)


def videos(spark: SparkSession, root: str) -> DataFrame:
    """One flattened row per video."""
    return Fd.one_per_video(flatten_feed(spark, root))


def known_keys(spark: SparkSession, root: str, collections=("raw", "inbox")) -> DataFrame:
    """Video ids and source URLs recorded in the front matter of stored notes."""
    return Fd.frontmatter_keys(vault_notes(spark, root, collections=list(collections)))


def new_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Feed videos that no stored note records yet, one row per video."""
    return Fd.new_feed_records(flatten_feed(spark, root), known_keys(spark, root))


def clean_captions(spark: SparkSession, root: str) -> DataFrame:
    """Each video's latest captions as one plain transcript with its word count."""
    return Fd.clean_captions(read_table(spark, root, "caption_files"))


def assign_names(spark: SparkSession, root: str) -> DataFrame:
    """Storage file name of every video and how many videos share it."""
    return Fd.assign_names(videos(spark, root))


def chapter_list(spark: SparkSession, root: str) -> DataFrame:
    """Each video's chapters as an ordered list of start times and titles."""
    return Fd.chapter_list(videos(spark, root))


def sample_feed(spark: SparkSession, root: str) -> DataFrame:
    """A seeded review sample of up to three described items per playlist."""
    return Fd.sample_feed(flatten_feed(spark, root))


def normalize_titles(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct feed title cleaned: capitals to title case, long titles cut at a word."""
    return Fd.normalize_titles(feed_items(spark, root))


def triage_feed(spark: SparkSession, root: str) -> DataFrame:
    """Outcome of every playlist entry before day notes are written."""
    known = known_keys(spark, root, ("raw", "inbox")).unionByName(
        Fd.frontmatter_keys(vault_notes(spark, root, prefix="program_")))
    return Fd.triage_feed(flatten_feed(spark, root), known.filter("key = 'source_url'"))


def approx_distinct_videos(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of distinct videos per channel."""
    return Fd.approx_distinct_videos(feed_items(spark, root))


def forecast_rows(spark: SparkSession, root: str) -> DataFrame:
    """Daily forecast rows per location and date from the landed payloads, latest fetch winning."""
    return Fd.forecast_rows(read_table(spark, root, "forecast_payloads"))


def playlist_history(spark: SparkSession, root: str) -> DataFrame:
    """When each video was in each playlist, when it vanished, and whether a note has saved it."""
    return Fd.playlist_history(feed_items(spark, root), known_keys(spark, root))
