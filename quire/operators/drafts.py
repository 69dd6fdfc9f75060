"""Write lessons with a caller's model: new drafts part by part, and reviews that resume where they stopped.

The caller's functions take and return columns, as pandas UDFs do. What they write is saved before it is
used, so that no text is asked for twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quire.functions.text import drop_cr
from quire.operators.corpus import MARKERS, sections
from quire.operators.lessons import length_gate
from quire.operators.relational import keep_first
from quire.session import cut_lineage

HEADINGS = {"conclusion": "\n## CONCLUSION & PRAYER\n", "discussion": "\n## REAL TALK\n"}


def draft_lessons(notes: DataFrame, write: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """A full lesson from every transcript with text: note_id, n_parts, draft.

    ``write`` gets a part's name, the lesson so far and the text to work from. It writes the introduction, every
    main point, the conclusion and a discussion, in this order; the first and the last see the whole
    transcript and no earlier part. The steps are as many as a lesson has parts, each over all lessons.
    """
    point = lambda s: s["kind"] != "conclusion"
    base = (notes.filter(F.col("text").isNotNull()).select("note_id", drop_cr("text").alias("source")).select("note_id", "source", sections(F.col("source")).alias("s"))
            .select("note_id", "source", F.filter("s", point).alias("points"), F.get(F.filter("s", lambda s: ~point(s)), F.lit(0))["text"].alias("end")))
    base = cut_lineage(base, "outlines")
    parts = []

    def ask(rows: DataFrame, part: Column, so_far: Column, text: Column) -> DataFrame:
        parts.append(cut_lineage(rows.select("note_id", F.lit(len(parts)).alias("no"), part.alias("part"), write(part, so_far, text).alias("text")), "lesson-parts"))
        return parts[-1]

    written = ask(base, F.lit("intro"), F.lit(""), F.col("source")).select("note_id", F.col("text").alias("so_far"))
    for k in range(len(MARKERS) - 1):
        at = F.get("points", F.lit(k))
        new = ask(base.filter(F.size("points") > k).join(written, "note_id"), at["kind"], F.col("so_far"), at["text"])
        written = written.join(new.select("note_id", "text"), "note_id", "left").select("note_id", F.concat_ws("\n\n", "so_far", "text").alias("so_far"))
    ask(base.join(written, "note_id"), F.lit("conclusion"), F.col("so_far"), F.coalesce("end", F.lit("")))
    ask(base, F.lit("discussion"), F.lit(""), F.col("source"))
    heading = F.create_map(*[F.lit(x) for kv in HEADINGS.items() for x in kv])
    rows = reduce(DataFrame.unionByName, parts).select("note_id", "no", F.concat_ws("\n\n", F.try_element_at(heading, F.col("part")), "text").alias("text"))
    return rows.groupBy("note_id").agg(F.count("*").cast("int").alias("n_parts"),
                                       F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("no", "text"))), lambda p: p["text"]), "\n\n").alias("draft"))


def review_states(checkpoints: DataFrame) -> DataFrame:
    """Each lesson's newest checkpoint: which stages it finished, and the text it cut.

    Anything but a JSON object says nothing, and only a JSON true finishes a stage.
    """
    newest = keep_first(checkpoints, ["lesson_id"], [F.desc("saved_at"), F.desc("state")]).withColumn("js", F.try_parse_json("state"))
    done = lambda key: F.coalesce(F.to_json(F.try_variant_get("js", f"$.{key}", "variant")) == "true", F.lit(False))
    return newest.select("lesson_id", done("step1_complete").alias("has_cut"), done("step2_complete").alias("has_analysis"),
                         F.try_variant_get("js", "$.refined_draft", "string").alias("refined_draft"))


def resume_reviews(lessons: DataFrame, checkpoints: DataFrame, cut: Callable[[Column], Column], analyse: Callable[[Column], Column],
                   save: Callable[[DataFrame], object] = lambda finished: None) -> DataFrame:
    """Finish every lesson's review: lesson_id, final_edited, redteam_feedback, did_cut, did_analysis, reviewed.

    Lessons over the length target are cut, and those and the ones within it analysed; shorter ones stay as they are.
    Stages that a checkpoint has finished aren't run again. ``save`` gets the new checkpoints after each stage.
    """
    texts = lessons.select("lesson_id", "final_edited", "draft", "redteam_feedback")
    rows = (texts.join(length_gate(lessons).select("lesson_id", "verdict", "gated"), "lesson_id").join(review_states(checkpoints), "lesson_id", "left")
            .withColumns({c: F.coalesce(c, F.lit(False)) for c in ("has_cut", "has_analysis")}))
    long = F.col("verdict") == "needs_cut"
    rows = cut_lineage(rows.withColumns({"did_cut": long & ~F.col("has_cut"), "reviewed": F.col("verdict").isin("needs_cut", "in_range")}), "reviews")

    cuts = cut_lineage(rows.filter("did_cut").select("lesson_id", cut(F.col("gated")).alias("cut_text")), "cuts")
    save(cuts.select("lesson_id", F.to_json(F.struct(F.lit(True).alias("step1_complete"), F.col("cut_text").alias("refined_draft"))).alias("state")))
    kept = F.coalesce(*(F.nullif(F.col(c), F.lit("")) for c in ("refined_draft", "final_edited", "draft")))
    rows = rows.join(cuts, "lesson_id", "left").withColumn("refined", F.when(F.col("did_cut"), F.col("cut_text")).when(long, kept).otherwise(F.col("gated")))

    asked = rows.filter("reviewed and not has_analysis")
    analyses = cut_lineage(asked.select("lesson_id", "refined", analyse(F.col("refined")).alias("analysis")), "analyses")
    save(analyses.select("lesson_id", F.to_json(F.struct(F.lit(True).alias("step1_complete"), F.lit(True).alias("step2_complete"), F.col("refined").alias("refined_draft"))).alias("state")))
    did = F.col("reviewed") & ~F.col("has_analysis")
    return (rows.join(analyses.select("lesson_id", "analysis"), "lesson_id", "left")
            .select("lesson_id", F.when(F.col("did_cut"), F.col("cut_text")).otherwise(F.col("final_edited")).alias("final_edited"),
                    F.when(did, F.col("analysis")).otherwise(F.col("redteam_feedback")).alias("redteam_feedback"), "did_cut", did.alias("did_analysis"), "reviewed"))
