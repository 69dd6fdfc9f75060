"""Video feed, caption and forecast tables.

Landed playlist pages are re-fetched over time and one shared playlist can
hold a large share of all rows, so per-playlist steps avoid windows over the
playlist key: the latest fetch is found with a partial aggregate and joined
back (adaptive execution splits a skewed join partition), and the sample
uses a window group limit, which trims rows before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.text import (drop_cr, is_blank, lines, nstruct, slug, strip,
                                  title_case_runs)

WATCH_URL = "https://video.example.invalid/watch?v="
CHAPTER_TYPE = "array<struct<start_time:double,end_time:double,title:string>>"


def latest_fetch(feed: DataFrame) -> DataFrame:
    """Rows of each playlist's latest fetch."""
    top = feed.groupBy("playlist_id").agg(F.max("fetched_at").alias("_top"))
    return (feed.join(top, "playlist_id")
            .filter(F.col("fetched_at") == F.col("_top")).drop("_top"))


def flatten_feed(feed: DataFrame, as_of: str) -> DataFrame:
    """One clean video row per playlist position of each playlist's latest fetch.

    Removed entries and non-videos are dropped (positions keep their numbers,
    so gaps remain); a position holding several rows keeps the lowest
    video_id. The URL is derived from the id; missing fields get defaults.
    """
    cur = (latest_fetch(feed.select("playlist_id", "position", "video_id", "entry_type", "title", "channel",
                                    "upload_date", "duration", "description", "chapters", "fetched_at"))
           .filter(F.col("video_id").isNotNull() & (F.col("entry_type") == "video")))
    one = (cur.groupBy("playlist_id", "position")
           .agg(F.min_by(F.struct("video_id", "title", "channel", "upload_date", "duration", "description",
                                  "chapters"), "video_id").alias("r")))
    return one.select(
        "playlist_id", "position", F.col("r.video_id").alias("video_id"),
        F.concat(F.lit(WATCH_URL), F.col("r.video_id")).alias("url"),
        F.coalesce("r.title", F.lit("Unknown Title")).alias("title"),
        F.coalesce("r.channel", F.lit("Unknown Channel")).alias("channel"),
        F.coalesce("r.upload_date", F.date_format(F.lit(as_of).cast("date"), "yyyyMMdd")).alias("upload_date"),
        F.coalesce("r.duration", F.lit(0)).cast("long").alias("duration"),
        F.coalesce("r.description", F.lit("")).alias("description"),
        F.coalesce("r.chapters", F.array().cast(CHAPTER_TYPE)).alias("chapters"))


def one_per_video(flat: DataFrame) -> DataFrame:
    """One flattened row per video_id: the lowest playlist_id, then position."""
    cols = [c for c in flat.columns if c not in ("video_id",)]
    return (flat.groupBy("video_id").agg(F.min(F.struct(*cols)).alias("r"))
            .select("video_id", *[F.col(f"r.{c}").alias(c) for c in cols]))


def frontmatter_keys(notes: DataFrame) -> DataFrame:
    """video_id and source_url values of each note's leading front matter.

    Columns: key ('video_id' or 'source_url'), value.
    """
    t = drop_cr(F.col("text"))
    fm = F.regexp_extract(t, r"(?s)\A---[^\n]*\n(.*?\n)??---[ \t]*(?:\n|\z)", 1)
    ls = lines(fm)
    vals = F.transform(F.filter(ls, lambda l: l.startswith("video_id: ") | l.startswith("source_url: ")),
                       lambda l: nstruct(key=F.substring_index(l, ": ", 1),
                                         value=strip(F.substr(l, F.locate(": ", l) + 2, F.length(l)))))
    return (notes.filter(F.col("text").isNotNull())
            .select(F.explode(vals).alias("k")).select("k.key", "k.value").distinct())


def new_feed_records(flat: DataFrame, known: DataFrame) -> DataFrame:
    """Videos no stored note records by video id or source URL, one row per video."""
    ids = known.filter(F.col("key") == "video_id").select(F.col("value").alias("video_id"))
    urls = known.filter(F.col("key") == "source_url").select(F.col("value").alias("url"))
    fresh = flat.join(ids, "video_id", "left_anti").join(urls, "url", "left_anti")
    return one_per_video(fresh.select("video_id", "playlist_id", "position", "url", "title"))


def clean_captions(captions: DataFrame) -> DataFrame:
    """One plain transcript per video from its latest caption file.

    Timing, blank and header lines are skipped, tags removed, and a line equal
    to the one before it dropped; kept lines are joined with spaces.
    """
    latest = (captions.groupBy("video_id").agg(F.max(F.struct("fetched_at", "vtt")).alias("m"))
              .select("video_id", F.col("m.vtt").alias("vtt")))
    ls = lines(drop_cr(F.col("vtt")))
    cand = F.transform(F.filter(ls, lambda l: ~l.contains("-->") & (strip(l) != "")
                                & ~strip(l).startswith("WEBVTT") & ~strip(l).startswith("Kind:")
                                & ~strip(l).startswith("Language:")),
                       lambda l: strip(F.regexp_replace(l, "<[^>]+>", "")))
    c = F.col("cand")
    kept = F.filter(c, lambda l, i: l != F.coalesce(F.get(c, i - 1), F.lit("")))
    return (latest.select("video_id", cand.alias("cand"))
            .select("video_id", F.array_join(kept, " ").alias("transcript"))
            .select("video_id", "transcript",
                    F.regexp_count("transcript", F.lit(r"(?U)\S+")).cast("long").alias("n_words")))


def assign_names(videos: DataFrame) -> DataFrame:
    """Storage file name per video and how many videos share it."""
    fn = F.concat(F.col("upload_date"), F.lit("_"), slug(F.col("title"), 50, 10), F.lit(".md"))
    named = videos.select("video_id", fn.alias("filename"))
    counts = named.groupBy("filename").agg(F.count(F.lit(1)).alias("n_same_name"))
    return named.join(counts, "filename").select("video_id", "filename", "n_same_name")


def chapter_list(videos: DataFrame) -> DataFrame:
    """Each video's chapters as ``H:MM:SS - title`` lines in start order."""
    ch = F.transform("chapters", lambda c, i: nstruct(
        s=F.coalesce(c["start_time"], F.lit(0.0)), i=i,
        line=F.format_string("%d:%02d:%02d - %s",
                             (F.coalesce(c["start_time"], F.lit(0.0)).cast("long") / 3600).cast("long"),
                             ((F.coalesce(c["start_time"], F.lit(0.0)).cast("long") % 3600) / 60).cast("long"),
                             F.coalesce(c["start_time"], F.lit(0.0)).cast("long") % 60,
                             F.coalesce(c["title"], F.lit("")))))
    ordered = F.transform(F.array_sort(ch), lambda c: c["line"])
    return (videos.filter(F.size("chapters") > 0)
            .select("video_id", F.size("chapters").cast("int").alias("n_chapters"),
                    F.array_join(ordered, "\n").alias("text")))


def sample_feed(flat: DataFrame, seed: int = 7, n: int = 3) -> DataFrame:
    """Exactly min(n, eligible) seeded picks with a description per playlist."""
    w = Window.partitionBy("playlist_id").orderBy(F.xxhash64(F.lit(seed), "playlist_id", "position"), "position")
    return (flat.filter(~is_blank(F.col("description")))
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n)
            .select("playlist_id", "position", "video_id", "title"))


def normalize_titles(feed: DataFrame, max_len: int = 50) -> DataFrame:
    """All-capital titles become title case; long ones are cut back to a space."""
    t = feed.select("title").filter(F.col("title").isNotNull()).distinct()
    cased = F.when(F.col("title") == F.upper("title"), title_case_runs(F.col("title"))).otherwise(F.col("title"))
    cut = F.substr(cased, F.lit(1), F.lit(max_len))
    back = F.when(cut.contains(" "), F.regexp_replace(cut, " [^ ]*$", "")).otherwise(cut)
    clean = F.when(F.char_length(cased) > max_len, back).otherwise(cased)
    return t.select("title", clean.alias("clean_title"), (clean != F.col("title")).alias("changed"))


def triage_feed(flat: DataFrame, known_urls: DataFrame, force: bool = False,
                formatter=None) -> DataFrame:
    """Outcome per playlist entry before day notes are written.

    ``dup`` when the URL is already recorded (unless forced), ``empty`` for a
    blank description, ``model_skip`` when the formatted description starts
    with ``SKIP:``, else ``written``. ``formatter`` maps the description
    column to the formatted text (default: the description itself).
    """
    known = known_urls.select(F.col("value").alias("url")).distinct().withColumn("_known", F.lit(True))
    fmt = formatter(F.col("description")) if formatter else F.col("description")
    dup = F.lit(False) if force else F.coalesce("_known", F.lit(False))
    outcome = (F.when(dup, "dup").when(is_blank(F.col("description")), "empty")
               .when(strip(fmt).startswith("SKIP:"), "model_skip").otherwise("written"))
    return (flat.join(known, "url", "left")
            .select("playlist_id", "position", "video_id", "url", outcome.alias("outcome")))


def approx_distinct_videos(feed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct videos per channel from mergeable HLL sketches.

    The sketch is exact while a channel holds few ids and has about 0.8%
    relative error at lg_k 14; partial sketches merge before the shuffle.
    """
    return (feed.filter(F.col("channel").isNotNull() & F.col("video_id").isNotNull())
            .groupBy("channel")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).cast("double").alias("est_videos")))


FORECAST_SCHEMA = ("struct<daily:struct<time:array<string>,temperature_2m_max:array<double>,"
                   "temperature_2m_min:array<double>,precipitation_sum:array<double>,"
                   "precipitation_probability_max:array<double>,wind_speed_10m_max:array<double>>>")


def forecast_rows(payloads: DataFrame) -> DataFrame:
    """One row per location and date, aligned from the payload's daily arrays.

    The date array drives the rows; a short or missing measure array gives
    null. The latest fetch wins per location and date (ties: greatest payload).
    """
    valid = F.try_parse_json("payload").isNotNull()
    js = F.from_json("payload", FORECAST_SCHEMA)
    d = js["daily"]
    rows = F.transform(d["time"], lambda t, i: nstruct(
        date=F.try_to_date(t, "yyyy-MM-dd"),
        high=F.get(d["temperature_2m_max"], i), low=F.get(d["temperature_2m_min"], i),
        rain=F.get(d["precipitation_sum"], i),
        rain_prob=F.get(d["precipitation_probability_max"], i).cast("int"),
        wind=F.get(d["wind_speed_10m_max"], i)))
    ex = (payloads.select("location_id", "fetched_at", "payload", F.when(valid, rows).alias("rows"))
          .select("location_id", "fetched_at", "payload", F.explode("rows").alias("r"))
          .filter(F.col("r.date").isNotNull()))
    best = (ex.groupBy("location_id", F.col("r.date").alias("date"))
            .agg(F.max(F.struct("fetched_at", "payload", "r")).alias("m")))
    return best.select("location_id", "date", F.col("m.r.high").alias("high"), F.col("m.r.low").alias("low"),
                       F.col("m.r.rain").alias("rain"), F.col("m.r.rain_prob").alias("rain_prob"),
                       F.col("m.r.wind").alias("wind"), F.col("m.fetched_at").alias("fetched_at"))


def playlist_history(feed: DataFrame, known: DataFrame) -> DataFrame:
    """When each video was in each playlist: one row per unbroken run of fetches that hold it.

    ``gone_at`` is the first fetch without it after the run, and ``saved`` tells whether a stored note records the video
    (``known`` as in :func:`new_feed_records`), so gone videos that nobody saved can be found. Removed entries hold no
    video, but their fetch counts.
    """
    by_time = Window.partitionBy("playlist_id").orderBy("fetched_at")
    fetches = (feed.select("playlist_id", "fetched_at").distinct()
               .withColumn("fetch_no", F.row_number().over(by_time)).withColumn("next_at", F.lead("fetched_at").over(by_time)))
    held = feed.filter("video_id is not null").select("playlist_id", "fetched_at", "video_id").distinct()
    own = Window.partitionBy("playlist_id", "video_id").orderBy("fetch_no")
    runs = (held.join(fetches, ["playlist_id", "fetched_at"])
            .withColumn("run", F.col("fetch_no") - F.row_number().over(own))
            .groupBy("playlist_id", "video_id", "run")
            .agg(F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"),
                 F.max(F.struct("fetch_no", "next_at")).alias("last"), F.count("*").alias("n_fetches")))
    by_url = (F.col("key") == "source_url") & F.col("value").startswith(WATCH_URL)
    recorded = (known.select(F.when(F.col("key") == "video_id", F.col("value")).when(by_url, F.substr("value", F.lit(len(WATCH_URL) + 1))).alias("video_id"))
                .filter("video_id is not null").distinct().withColumn("saved", F.lit(True)))
    return runs.join(recorded, "video_id", "left").select(
        "playlist_id", "video_id", "first_seen", "last_seen", F.col("last.next_at").alias("gone_at"), "n_fetches",
        F.coalesce("saved", F.lit(False)).alias("saved"))
