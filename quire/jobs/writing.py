"""Jobs that write documents, lessons and pages, with the caller's functions where a model or a service is asked.

Documents go to new folders in the session's work folder. What the next run needs is saved (:mod:`quire.sources.state`). Functions that write text take and return
columns, as pandas UDFs do.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.functions.text import drop_cr, strip
from quire.jobs import corpus as JC
from quire.jobs.feed import feed_items
from quire.operators import corpus as C
from quire.operators import drafts as D
from quire.operators import ingest as I
from quire.operators.delivery import OUTCOME, deliver_batches
from quire.operators.feed import flatten_feed
from quire.operators.search import search_documents
from quire.session import cut_lineage, fresh_path
from quire.sources import vault as V
from quire.sources.state import SavedTables
from quire.sources.tables import read_table, vault_notes

AS_OF = "2026-07-01"


def program_day_documents(spark: SparkSession, root: str, formatted: Callable[[Column], Column] = strip, held: DataFrame | None = None) -> DataFrame:
    """Make every workout playlist a program: a folder with one Markdown document per day's video.

    Writes the documents and a log of the videos left out, with the reason.
    """
    docs = cut_lineage(I.program_documents(flatten_feed(feed_items(spark, root), AS_OF), formatted, held), "program-days")
    docs.filter("skipped is not null").select("playlist_id", "position", "skipped").write.parquet(fresh_path(spark, "skipped-videos"))
    docs = docs.filter("skipped is null").drop("skipped")
    I.write_documents(I.distinct_paths(docs, "playlist_id", "position"), fresh_path(spark, "programs"))
    return docs


def outline_documents(spark: SparkSession, root: str, outline: Callable[[Column], Column] = drop_cr) -> DataFrame:
    """Write an outline document for every transcript; without a model, the transcript itself is the outline."""
    notes = cut_lineage(JC.transcript_notes(spark, root), "transcripts")
    docs = cut_lineage(I.outline_documents(notes, C.resolve_references(notes), C.header_fields(notes), outline), "outlines")
    I.write_documents(I.distinct_paths(docs.withColumn("folder", F.lit("theology")), "folder", "note_id"), fresh_path(spark, "outline-documents"))
    return docs


def search_vault(spark: SparkSession, root: str) -> DataFrame:
    """The household's notes that best answer the cravings of each plan request."""
    notes = V.scan_notes(vault_notes(spark, root)).filter(F.col("text").isNotNull())
    return search_documents(notes, read_table(spark, root, "plan_requests").select("request_id", "owner_id", F.col("cravings").alias("words")))


def lessons_table(spark: SparkSession, root: str) -> DataFrame:
    """The lessons as the last run has left them."""
    return SavedTables(spark, "lessons").newest("lessons", read_table(spark, root, "lessons"))


def open_checkpoints(spark: SparkSession, root: str) -> DataFrame:
    """Checkpoints of unfinished reviews, those of a run that broke off included."""
    saved = SavedTables(spark, "lessons")
    return saved.with_added("checkpoints", saved.newest("open_checkpoints", read_table(spark, root, "review_checkpoints")), since="open_checkpoints")


def draft_lessons(spark: SparkSession, root: str, write: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """Draft a lesson from every transcript, and write the lessons table with the drafts as new lessons."""
    notes = cut_lineage(JC.transcript_notes(spark, root), "transcripts")
    drafts = cut_lineage(D.draft_lessons(notes, write), "drafts")
    lessons = lessons_table(spark, root)
    about = notes.select("note_id", "owner_id", "filename", "modified_at").join(C.header_fields(notes).select("note_id", "title", "url"), "note_id")
    identity = F.regexp_replace(F.md5(F.concat(F.lit("note "), "note_id").cast("binary")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    new = drafts.join(about, "note_id").select(identity.alias("lesson_id"), F.col("owner_id").cast("string").alias("author_id"), F.coalesce("title", "filename").alias("title"),
                                               F.to_date("modified_at").alias("lesson_date"), "draft", F.coalesce("url", F.lit("")).alias("page_url"),
                                               F.lit(AS_OF).cast("timestamp_ntz").alias("updated_at"))
    new = new.join(lessons.select("lesson_id"), "lesson_id", "left_anti")
    SavedTables(spark, "lessons").save(lessons=lessons.unionByName(new, allowMissingColumns=True))
    return drafts


def resume_lesson_reviews(spark: SparkSession, root: str, cut: Callable[[Column], Column], analyse: Callable[[Column], Column]) -> DataFrame:
    """Finish all interrupted lesson reviews from their checkpoints."""
    lessons = lessons_table(spark, root)
    return finish_reviews(lessons, lessons, open_checkpoints(spark, root), cut, analyse)


def finish_reviews(lessons: DataFrame, asked: DataFrame, checkpoints: DataFrame, cut: Callable[[Column], Column], analyse: Callable[[Column], Column],
                   as_of: str = AS_OF) -> DataFrame:
    """Review the lessons ``asked`` for, saving a checkpoint after each stage, from which a run after a crash goes on.

    At the end the checkpoints of finished reviews go, and the next lessons table is saved, with ``as_of`` on changed lessons.
    """
    saved = SavedTables(lessons.sparkSession, "lessons")

    def save(finished: DataFrame) -> None:
        saved.save(checkpoints=finished.select("lesson_id", F.lit(as_of).cast("timestamp").alias("saved_at"), "state"))

    done = cut_lineage(D.resume_reviews(asked, checkpoints, cut, analyse, save), "reviewed")
    new = done.filter("did_cut or did_analysis").select("lesson_id", F.col("final_edited").alias("_text"), F.col("redteam_feedback").alias("_feedback"), F.lit(True).alias("_new"))
    taken = lambda value, column: F.when(F.col("_new"), value).otherwise(F.col(column))
    changed = (lessons.join(new, "lesson_id", "left").withColumns({"final_edited": taken(F.col("_text"), "final_edited"), "redteam_feedback": taken(F.col("_feedback"), "redteam_feedback"),
                                                                   "updated_at": taken(F.lit(as_of).cast("timestamp_ntz"), "updated_at")})
               .select(lessons.columns))
    saved.save(lessons=changed, open_checkpoints=checkpoints.join(done.filter("reviewed"), "lesson_id", "left_anti"))
    return done.drop("reviewed")


def daily_inbox_catchup(spark: SparkSession, root: str, label: Callable[[Column, Column], Column], archive: DataFrame | None = None, dry_run: bool = False) -> DataFrame:
    """Ingest all that the inbox received since the last run, as a run on each day would have.

    ``label`` gives a note's domain from its id and content. ``archive`` is what earlier runs archived, by default what they saved. Unless dry, writes the new
    pages, and then saves the notes archived, the index links and a log entry for each inserted note in one step.
    """
    notes = vault_notes(spark, root, collections=["inbox"])
    parsed = V.parse_raw_documents(notes, AS_OF).filter("has_fm").join(notes.select("note_id", "modified_at"), "note_id")
    parsed = cut_lineage(parsed.withColumn("domain", label(F.col("note_id"), F.col("content"))), "inbox")
    saved = SavedTables(spark, "inbox")
    before = archive if archive is not None else saved.with_added("archive", spark.createDataFrame([], "note_id long, owner_id long, page string"))
    actions = cut_lineage(I.catch_up(parsed, before), "inbox-actions")
    if not dry_run:
        new = actions.filter("action = 'inserted'")
        pages = I.render_document(parsed.join(new.select("note_id", "page"), "note_id"), "summary", keep=["owner_id"])
        I.write_documents(pages.withColumn("domain", F.concat_ws("/", "owner_id", "domain")), fresh_path(spark, "pages"))
        saved.save(archive=new.select("note_id", "owner_id", "page"), log=new.select("note_id", "owner_id", "run_date", "page"),
                   links=new.select("owner_id", F.substring_index("page", "/", 1).alias("domain"), "link"))
    return actions.drop("owner_id")


def deliver_program_pages(spark: SparkSession, root: str, send: Callable[[int, int, str, int], None], wait: Callable[[float], None],
                          record: DataFrame | None = None) -> DataFrame:
    """Send all program pages in batches and return the record of what arrived.

    The next run takes it as ``record``, or finds it saved, and sends only what is missing.
    """
    saved = SavedTables(spark, "deliveries")
    if record is None and saved.kept:
        record = saved.with_added("record", spark.createDataFrame([], OUTCOME))
    new = cut_lineage(deliver_batches(JC.batches(spark, root), send, record, wait), "deliveries")
    saved.save(record=new.filter("status = 'sent'"))
    if record is None:
        return new
    return record.filter("status = 'sent'").select(new.columns).unionByName(new)
