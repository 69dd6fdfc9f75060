"""Whole jobs: inbox ingest, feed landing, lesson review, profile refresh, program publishing, events.

Each job chains the operators of one workflow over the source tables. Jobs
that write take their output folders from the session's shared work folder
and never overwrite a path they read; every write is a new snapshot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.jobs.feed import feed_items, known_keys
from quire.jobs.writing import finish_reviews, lessons_table, open_checkpoints
from quire.operators import calendar as K
from quire.operators import corpus as C
from quire.operators import enrich as En
from quire.operators import feed as Fd
from quire.operators import ingest as I
from quire.operators import lessons as L
from quire.operators.relational import bucketed_number, outcome_counts
from quire.functions.shipping import ship_module
from quire.session import cut_lineage, fresh_path
from quire.sources import vault as V
from quire.sources.state import SavedTables
from quire.sources.tables import read_table, vault_notes

AS_OF = "2026-07-01"


# --------------------------------------------------------------------------- inbox

def _labelled(spark, root, collection):
    parsed = V.parse_raw_documents(vault_notes(spark, root, collections=[collection]), AS_OF).filter("has_fm")
    return En.label_documents(parsed)


def label_documents(spark: SparkSession, root: str) -> DataFrame:
    """Domain label of every parsed inbox note."""
    return _labelled(spark, root, "inbox").select("note_id", "filename", "title", "domain")


def _pages(spark, root):
    """Summary pages already written: the processed raw notes, by their labelled domain."""
    return _labelled(spark, root, "raw").select("domain", "filename", "title")


def plan_ingest(spark: SparkSession, root: str, force: bool = False, archived: DataFrame | None = None) -> DataFrame:
    """Insert, skip or overwrite decision for every parsed inbox note; ``archived`` holds the notes of earlier runs."""
    archived = archived if archived is not None else spark.createDataFrame([], "domain string, filename string")
    return I.plan_ingest(_labelled(spark, root, "inbox"), _pages(spark, root), archived, force)


def update_link_index(spark: SparkSession, root: str) -> DataFrame:
    """The domain link index after adding the inbox notes that will be inserted."""
    pages = cut_lineage(_pages(spark, root), "labelled-pages")
    plan = I.plan_ingest(_labelled(spark, root, "inbox"), pages, spark.createDataFrame([], "domain string, filename string"))
    return I.update_link_index(I.page_links(pages), plan.filter("action = 'insert'"))


def raw_inbox_ingest(spark: SparkSession, root: str, dry_run: bool = False, force: bool = False, archived: DataFrame | None = None) -> DataFrame:
    """Parse, label and plan the inbox; unless dry, write pages and save archive list, index and log.

    ``archived`` (domain, filename) is the archive of earlier runs, by default what they saved; its notes are skipped. Returns the
    plan. Pages are Markdown files in a new folder. Saved in one step are archive (the sources moved by this run), index (the next
    index) and log (one row per insert).
    """
    saved = SavedTables(spark, "raw-inbox")
    inbox = cut_lineage(_labelled(spark, root, "inbox"))
    pages = cut_lineage(_pages(spark, root), "labelled-pages")
    archived = archived if archived is not None else saved.with_added("archive", spark.createDataFrame([], "domain string, filename string"))
    plan = cut_lineage(I.plan_ingest(inbox, pages, archived, force))
    if dry_run:
        return plan
    todo = plan.filter(F.col("action").isin("insert", "overwrite")).select("note_id", "action")
    rows = inbox.join(todo, "note_id")
    I.write_documents(I.render_document(rows, "summary"), fresh_path(spark, "pages"))
    saved.save(archive=rows.select("domain", "filename").distinct(), index=I.update_link_index(I.page_links(pages), plan.filter("action = 'insert'")),
               log=plan.filter("update_index").select("note_id", "title", "domain", F.lit(AS_OF).alias("date")))
    return plan


# --------------------------------------------------------------------------- feed

def feed_ingest(spark: SparkSession, root: str, summarise: Callable[[list[str]], list[str]],
                write: bool = True) -> DataFrame:
    """Land new feed videos as raw notes: flatten, skip known, clean captions, summarise, name, render.

    ``summarise`` gets descriptions and returns a JSON reply with summary and skip for each; it is asked
    once per video. Videos whose file names clash get their video id added to it.
    """
    fresh = Fd.new_feed_records(Fd.flatten_feed(feed_items(spark, root), AS_OF), known_keys(spark, root))
    vids = Fd.one_per_video(Fd.flatten_feed(feed_items(spark, root), AS_OF)).join(
        fresh.select("video_id"), "video_id", "left_semi")
    caps = Fd.clean_captions(read_table(spark, root, "caption_files"))
    summ = cut_lineage(En.enrich_rows(vids, summarise, "description", ["video_id"], "summary string, skip boolean",
                                      F.struct(F.lit("").alias("summary"), F.lit(True).alias("skip"))), "summaries")
    names = Fd.assign_names(vids)
    rows = (vids.join(caps, "video_id", "left").join(summ, "video_id").join(names, "video_id")
            .withColumn("summary", F.col("result.summary"))
            .withColumn("domain", F.lit("raw"))
            .withColumn("filename", F.when(F.col("n_same_name") > 1, F.concat(
                F.regexp_replace("filename", r"\.md$", ""), F.lit("-"), F.col("video_id"), F.lit(".md"))).otherwise(F.col("filename"))))
    docs = cut_lineage(I.render_document(rows, "raw", keep=["video_id", "n_same_name"]))
    if write:
        I.write_documents(docs.select("domain", "path", "text"), fresh_path(spark, "raw-notes"))
    return docs.select("video_id", "path", "n_same_name", "text")


def export_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    """Render every feed video in the raw layout and write one Markdown file for each, in a folder for its domain."""
    vids = Fd.one_per_video(Fd.flatten_feed(feed_items(spark, root), AS_OF))
    caps = Fd.clean_captions(read_table(spark, root, "caption_files"))
    rows = (vids.join(caps, "video_id", "left").join(Fd.assign_names(vids), "video_id")
            .withColumn("content", F.col("description")).withColumn("summary", F.col("description")))
    rows = En.label_documents(rows)
    docs = cut_lineage(I.render_document(rows, "raw"))
    I.write_documents(docs, fresh_path(spark, "export"))
    return docs.select("domain", "path", "text")


# --------------------------------------------------------------------------- lesson review

def lesson_review_gate(spark: SparkSession, root: str, urls: DataFrame | None = None, *, cut: Callable[[Column], Column],
                       analyse: Callable[[Column], Column]) -> DataFrame:
    """Look lessons up by URL and review them: gate their length, cut the long ones, analyse, write the results back.

    ``urls`` (probe_id, page_url) asks for lessons, by default for all. Stages finished by an earlier run are taken from its checkpoints.
    """
    lessons = lessons_table(spark, root)
    probes = urls if urls is not None else lessons.select(F.col("lesson_id").alias("probe_id"), "page_url")
    found = L.lookup_by_url(probes, lessons).filter("status = 'found'").select("lesson_id").distinct()
    asked = lessons.join(found, "lesson_id", "left_semi")
    return finish_reviews(lessons, asked, open_checkpoints(spark, root), cut, analyse).join(L.length_gate(asked).select("lesson_id", "verdict"), "lesson_id")


# --------------------------------------------------------------------------- voice profile

def derived_profiles(latest: DataFrame) -> DataFrame:
    """A profile JSON per author from style-profile counts and examples."""
    sp = L.style_profile(latest)
    kinds = {"conjunction_openers": "conjunction_openers", "transitions": "transitions",
             "questions": "signature_moves", "fragments": "sentence_style"}
    m = F.create_map(*[x for k, v in kinds.items() for x in (F.lit(k), F.lit(v))])
    fields = sp.select("author_id", F.try_element_at(m, F.col("kind")).alias("field"),
                       F.to_json(F.struct(F.col("n").alias("count"), F.col("examples").alias("examples"))).alias("v"))
    return (fields.groupBy("author_id")
            .agg(F.concat(F.lit("{"), F.array_join(F.sort_array(F.collect_list(
                F.concat(F.to_json(F.array("field")).substr(F.lit(2), F.length(F.to_json(F.array("field"))) - 2),
                         F.lit(":"), F.col("v")))), ","), F.lit("}")).alias("profile")))


def voice_profile_refresh(spark: SparkSession, root: str, confirm: bool = True) -> DataFrame:
    """Derive each author's profile from the latest lessons, diff it with the stored one, merge if confirmed.

    Only allow-listed fields that changed are replaced; the merged profile is
    stamped with the date and the source lessons only when something changed.
    """
    lessons = read_table(spark, root, "lessons")
    latest = L.latest_lessons(lessons)
    derived = derived_profiles(latest)
    # a version cut off in writing doesn't count
    stored = read_table(spark, root, "voice_profiles").filter(F.try_parse_json("profile").isNotNull())
    top = stored.groupBy("author_id").agg(F.max("version").alias("version"))
    both = (stored.join(top, ["author_id", "version"], "left_semi").select("author_id", "version", "saved_at", "profile")
            .unionByName(derived.join(top, "author_id", "left").select(
                "author_id", (F.coalesce("version", F.lit(0)) + 1).cast("int").alias("version"),
                F.lit(AS_OF).cast("timestamp").alias("saved_at"), "profile")))
    merged = L.merge_profile(both) if confirm else L.profile_diff(both)
    if not confirm:
        return merged
    changed = merged.groupBy("author_id").agg(F.max(F.col("replaced").cast("int")).alias("_c"))
    sources = latest.groupBy("author_id").agg(F.array_sort(F.collect_list("lesson_id")).alias("_src"))
    stamps = (changed.filter("_c = 1").join(sources, "author_id", "left")
              .select("author_id", F.explode(F.array(
                  F.struct(F.lit("last_updated").alias("field"), F.to_json(F.array(F.lit(AS_OF)))
                           .substr(F.lit(2), F.lit(12)).alias("value")),
                  F.struct(F.lit("source_lessons").alias("field"), F.to_json("_src").alias("value")))).alias("s"))
              .select("author_id", "s.field", "s.value", F.lit(True).alias("replaced")))
    return merged.join(stamps.select("author_id", "field"), ["author_id", "field"], "left_anti").unionByName(stamps)


# --------------------------------------------------------------------------- program publishing

def plan_publish(days: DataFrame, published: DataFrame, resume: bool = False) -> DataFrame:
    """Per program and day: create, skip or refuse, given pages already under the parent.

    ``days`` is :func:`order_series` output; ``published`` has (program_title,
    title) of pages already published. A program that exists is refused
    unless resuming, and then its existing days are skipped.
    """
    pub = published.select(F.trim("program_title").alias("program_title"), F.trim("title").alias("title"))
    progs = pub.select("program_title").distinct().withColumn("_exists", F.lit(True))
    pages = pub.distinct().withColumn("_page", F.lit(True))
    d = (days.withColumn("program_title", F.trim("program_title")).withColumn("title", F.trim("title"))
         .join(progs, "program_title", "left").join(pages, ["program_title", "title"], "left"))
    exists = F.coalesce("_exists", F.lit(False))
    action = (F.when(exists & F.lit(not resume), "refuse")
              .when(exists & F.coalesce("_page", F.lit(False)), "skip")
              .otherwise("create"))
    return d.select("collection", "program_title", "seq", "filename", "title", action.alias("action"))


def program_publish(spark: SparkSession, root: str, published: DataFrame | None = None,
                    resume: bool = False) -> DataFrame:
    """Order each program's days, decide what to publish, and write the block outbox for the creates."""
    notes = vault_notes(spark, root, prefix="program_")
    days = C.order_series(notes)
    pub = published if published is not None else spark.createDataFrame([], "program_title string, title string")
    plan = cut_lineage(plan_publish(days, pub, resume))
    ids = notes.select("note_id", "collection", "filename")
    create = plan.filter("action = 'create'").join(ids, ["collection", "filename"])
    batches = C.publish_batches(notes.join(create.select("note_id"), "note_id", "left_semi"))
    out = fresh_path(spark, "outbox")
    batches.join(create.select("note_id", "collection", "seq"), "note_id") \
        .repartition("note_id").sortWithinPartitions("note_id", "batch_no").write.parquet(out)
    return spark.read.parquet(out)


# --------------------------------------------------------------------------- events

def named_calendars(events: DataFrame) -> DataFrame:
    """(calendar, calendar_id, calendar_name) of names, in lower case, that only one calendar has."""
    return (events.groupBy(F.lower("calendar_name").alias("calendar"))
            .agg(F.min("calendar_id").alias("calendar_id"), F.max("calendar_id").alias("_last"), F.min("calendar_name").alias("calendar_name"))
            .filter(F.col("calendar_id") == F.col("_last")).drop("_last"))


def calendar_event_create(spark: SparkSession, root: str, calendars: DataFrame | None = None, as_of: str = AS_OF) -> DataFrame:
    """Validate requests, check conflicts on the chosen calendar, route invitations, create the events.

    ``calendars`` says which calendar a requested name means (see :func:`named_calendars`, its default). Requests for other names are rejected,
    as the event could land on a stranger's calendar. Rejected requests are saved with their reason, and created events
    join the calendar, where the next run finds them as conflicts; it takes up new requests only. Returns one row per created event.
    """
    saved = SavedTables(spark, "events")
    reqs = read_table(spark, root, "event_requests")
    if saved.kept:
        reqs = reqs.join(saved.with_added("requests", reqs.select("request_id").limit(0)), "request_id", "left_anti").select(reqs.columns)
    events = saved.with_added("created", read_table(spark, root, "calendar_entries"))
    v = cut_lineage(K.validate_event_requests(reqs))
    known = calendars if calendars is not None else named_calendars(events)
    v = cut_lineage(v.join(known, "calendar", "left").withColumn(
        "reason", F.coalesce("reason", F.when(F.col("calendar_id").isNull(), "no single calendar of that name"))), "placed-requests")
    probes = v.filter(F.col("reason").isNull())
    n_conf = K.count_conflicts(probes.select(F.col("request_id").alias("probe_id"), "calendar_id", F.col("start_ts").alias("p_start"),
                                             F.col("end_ts").alias("p_end")), events)
    invites = K.route_attendees(v).groupBy("request_id").agg(F.sort_array(F.collect_list("recipient")).alias("invitees"))
    top = events.agg(F.max("event_id")).first()[0] or 0
    numbered = bucketed_number(probes, [], [F.col("request_id")], F.floor(F.col("request_id") / 1_000_000),
                               "row_number", "_n")
    created = (numbered.join(n_conf, numbered.request_id == n_conf.probe_id, "left")
               .join(invites, "request_id", "left")
               .withColumn("event_id", F.lit(top) + F.col("_n"))
               .select("request_id", "event_id", "calendar_id", "calendar_name", "title", "start_ts", "end_ts", "location",
                       F.coalesce("n_conflicts", F.lit(0)).alias("n_conflicts"),
                       F.coalesce("invitees", F.array().cast("array<string>")).alias("invitees")))
    created = cut_lineage(created)
    new_rows = created.select("event_id", "calendar_id", "calendar_name", "title", "start_ts", "end_ts", F.lit(False).alias("all_day"), "location",
                              F.lit("").alias("link"), F.lit(as_of).cast("timestamp").alias("updated_at"))
    saved.save(created=new_rows, quarantine=v.filter(F.col("reason").isNotNull()), requests=v.select("request_id"))
    return created


def rename_outcomes(decisions: DataFrame) -> DataFrame:
    """Rename decisions counted per program and action."""
    return outcome_counts(decisions, ["collection"], "action")


ship_module(__name__)
