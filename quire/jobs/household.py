"""Calendar, finance, lesson and signal jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.jobs.corpus import plain_text_corpus
from quire.operators import calendar as K
from quire.operators import finance as Fi
from quire.operators import lessons as L
from quire.operators import relational as R
from quire.operators import signal as S
from quire.session import fresh_path
from quire.sources.tables import read_table

SEARCH = {"pattern": "soccer", "start_date": "2025-01-01", "end_date": "2025-12-31", "tz": "America/Chicago"}
PASTED_TITLES = "Dentist\nYoga\n Gym \n\nBook club"


def events(spark, root):
    """The synced calendar events."""
    return read_table(spark, root, "calendar_entries")


def validate_event_requests(spark: SparkSession, root: str) -> DataFrame:
    """Event requests validated, with resolved dates, UTC instants and a reason for each rejection.

    Rejected requests are also written to a new quarantine path.
    """
    quarantine_requests(spark, root)
    return K.validate_event_requests(read_table(spark, root, "event_requests")).drop("notes", "invite_override")


def quarantine_requests(spark: SparkSession, root: str, path: str | None = None) -> str:
    """Write rejected event requests, with their reason, to a new quarantine path."""
    v = K.validate_event_requests(read_table(spark, root, "event_requests"))
    out = path or fresh_path(spark, "event_request_quarantine")
    v.filter(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(out)
    return out


def route_attendees(spark: SparkSession, root: str) -> DataFrame:
    """Invitees of each valid family-calendar request."""
    return K.route_attendees(K.validate_event_requests(read_table(spark, root, "event_requests")))


def search_events(spark: SparkSession, root: str) -> DataFrame:
    """Events whose title contains the search pattern within the local date range, in start order."""
    return K.search_events(events(spark, root), **SEARCH).drop("start_ts", "end_ts")


def delete_matching_events(spark: SparkSession, root: str, confirm: bool = True) -> DataFrame:
    """Count the matches, then write the next snapshot without them to a new path and return it.

    In list mode (``confirm`` false) the matches and their count are returned and nothing is written.
    """
    ev = events(spark, root)
    matches = K.search_events(ev, **SEARCH)
    nxt, n = K.delete_matching(ev, matches, confirm)
    cols = ["event_id", "calendar_id", "title", "start_ts", "end_ts", "n_removed"]
    if not confirm:
        return nxt.select(*cols)
    out = fresh_path(spark, "calendar_entries")
    nxt.drop("n_removed").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out).withColumn("n_removed", F.lit(n).cast("long")).select(*cols)


def interval_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten overlapping events on the same calendar for every timed event."""
    return K.interval_conflicts(events(spark, root))


def calendar_busy_time(spark: SparkSession, root: str) -> DataFrame:
    """Booked time per calendar and day, overlapping events counted once."""
    return K.busy_time(events(spark, root))


def holiday_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Holiday dates and lawn products for every year the plan requests span."""
    return K.holiday_calendar(K.request_years(read_table(spark, root, "plan_requests")))


def upcoming_holiday_windows(spark: SparkSession, root: str) -> DataFrame:
    """Holidays whose treatment window meets each request's coming 60 days."""
    req = read_table(spark, root, "plan_requests")
    return K.upcoming_windows(req, K.holiday_calendar(K.request_years(req)))


def expand_abbreviations(spark: SparkSession, root: str) -> DataFrame:
    """Request titles and notes with shorthand tokens expanded."""
    return K.expand_abbreviations(read_table(spark, root, "event_requests"))


def filter_by_list(spark: SparkSession, root: str) -> DataFrame:
    """Calendar events whose title is on a pasted list."""
    return K.filter_by_list(events(spark, root), "title", PASTED_TITLES).select("event_id", "calendar_id", "title")


def rank_within(spark: SparkSession, root: str) -> DataFrame:
    """Rank of every event's start within its calendar."""
    ev = events(spark, root).select("event_id", "calendar_id", "start_ts")
    return R.bucketed_number(ev, ["calendar_id"], [F.col("start_ts")], F.to_date("start_ts"), "rank", "ranking")


def distinct_listagg(spark: SparkSession, root: str) -> DataFrame:
    """Each calendar's distinct locations as one sorted, comma-separated string."""
    return K.distinct_listagg(events(spark, root), "calendar_id", "location")


def scenario_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pay metrics of every household income scenario."""
    return Fi.scenario_metrics(read_table(spark, root, "pay_scenarios"))


def compare_scenarios(spark: SparkSession, root: str) -> DataFrame:
    """Scenario metrics as rows with the difference from the household's first scenario."""
    return Fi.compare_scenarios(Fi.scenario_metrics(read_table(spark, root, "pay_scenarios")))


def lessons(spark, root):
    """The lessons table."""
    return read_table(spark, root, "lessons")


def length_gate(spark: SparkSession, root: str) -> DataFrame:
    """Length verdict of every lesson against the target range."""
    return L.length_gate(lessons(spark, root)).drop("gated")


def latest_lessons(spark: SparkSession, root: str) -> DataFrame:
    """Each author's three newest lessons with edited text."""
    return L.latest_lessons(lessons(spark, root)).select("author_id", "rn", "lesson_id", "lesson_date", "title")


def lookup_lesson_by_url(spark: SparkSession, root: str) -> DataFrame:
    """Every lesson's page URL resolved back to a lesson through its page key."""
    ls = lessons(spark, root)
    return L.lookup_by_url(ls.select(F.col("lesson_id").alias("probe_id"), "page_url"), ls)


def style_audit(spark: SparkSession, root: str) -> DataFrame:
    """Banned phrases, sentence lengths and reading grade of each edited lesson."""
    return L.style_audit(lessons(spark, root))


def lesson_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th-percentile draft length per author."""
    return L.lesson_length_quantiles(lessons(spark, root))


def profile_diff(spark: SparkSession, root: str) -> DataFrame:
    """How each saved style-profile version differs from the previous one."""
    return L.profile_diff(read_table(spark, root, "voice_profiles"))


def merge_profile(spark: SparkSession, root: str, as_of: str = "2026-07-01") -> DataFrame:
    """Each author's newest profile folded into the previous one, allow-listed fields only.

    The merged fields are written to a new path, with a stamp (date and source
    versions) for every author whose profile changed; the merged rows are
    returned as read back.
    """
    profiles = read_table(spark, root, "voice_profiles")
    out = fresh_path(spark, "merged-profiles")
    L.merge_profile(profiles).write.parquet(out)
    merged = spark.read.parquet(out)
    L.merge_stamps(profiles, merged, as_of).write.parquet(fresh_path(spark, "profile-stamps"))
    return merged


def style_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each author's openers, questions, fragments and transitions from the latest lessons."""
    return L.style_profile(L.latest_lessons(lessons(spark, root)))


def silence_cutoff(spark: SparkSession, root: str) -> DataFrame:
    """Where each recorded audio stream stops, and how many chunks it keeps."""
    return S.silence_cutoff(read_table(spark, root, "audio_chunks"))


def signature_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The ten phrases that set each author's edited lessons apart from other authors and the transcripts."""
    return L.signature_phrases(lessons(spark, root), plain_text_corpus(spark, root))
