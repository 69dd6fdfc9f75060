"""Jobs on a few rows made up for the tests, with the results worked out by hand."""

import datetime as dt
import json

import pytest

from quire.jobs import corpus, feed, household, plans, vault

DAY = dt.datetime(2025, 3, 3)


@pytest.fixture
def notes(spark, tmp_path):
    """Writes notes given as (collection, filename, text) and returns the folder of the table."""
    def write(*rows):
        full = [(i, 1, f"{c}/{f}", c, f, t, DAY, len(t or "")) for i, (c, f, t) in enumerate(rows)]
        spark.createDataFrame(full, "note_id long, owner_id long, path string, collection string, filename string, text string, "
                                    "modified_at timestamp, size_bytes long").write.parquet(f"{tmp_path}/vault_notes.parquet")
        return str(tmp_path)
    return write


def test_supply_note_is_csv(spark, notes):
    root = notes(("supply", "last_order.md", '---\na: b\n---\nItem,Name,Schedule\n1,"Beans, green",weekly\n# note\n2,Tofu\n3,Tofu,monthly\n4,"A ""b""",x\n'))
    assert [tuple(r)[1:] for r in vault.supply_table(spark, root).orderBy("pos").collect()] == [
        (1, "Beans, green", "weekly", "vegetable"), (2, "Tofu", "", "protein"), (3, 'A "b"', "x", "vegetable")]


def test_bare_keys_say_nothing_of_a_recipe(spark, notes):
    note = "---\ntags: [planner]\ntags:\nneeds_side:\nseason: \neffort: low\n---\n```json\n{\"meal\": \"Soup\", \"season\": \"winter\"}\n```\n"
    assert [(r.meal, r.needs_side, r.season, r.effort) for r in vault.recipe_catalog(spark, notes(("recipes", "soup.md", note))).collect()] == [("Soup", False, "winter", "low")]


def test_a_recipe_note_is_parsed_once(spark, notes, capsys):
    vault.recipe_catalog(spark, notes(("recipes", "soup.md", "---\ntags: [planner]\n---\n"))).explain()
    plan = capsys.readouterr().out
    assert plan.count("parseJson(") == 1 and plan.count(", ---, 3)") == 2  # the front matter: are there three parts, and the second of them


def test_steps_name_their_amounts(spark, notes):
    recipe = {"name": "Soup", "ingredients": [{"item": "Red Onion", "amount": "2", "unit": ""}, {"item": "salt", "amount": "1", "unit": "tsp"}],
              "instructions": ["Chop the onion.", {"text": "Add SALT and red onion."}, "Serve."]}
    root = notes(("recipes", "soup.md", f"---\ntags: [planner]\n---\n```json\n{json.dumps(recipe)}\n```\n"))
    assert [r.text for r in plans.annotate_steps(spark, root).orderBy("step_no").collect()] == [
        "Chop the onion.  [2 Red Onion]", "Add SALT and red onion.  [2 Red Onion, 1 tsp salt]", "Serve."]


def test_raw_note_parts(spark, notes):
    root = notes(("raw", "a.md", "---\r\ndate: 2025-01-02\r\nchannel: One\r\nchannel: Two\r\n---\r\n# Title \r\n\r\n## Summary\n\nShort.\n\n---\n\n## Transcript\n\nLong text\n"),
                 ("inbox", "b.md", "no front matter"), ("raw", "c.md", "---\nx: y\n---\nplain"))
    rows = {r.note_id: r for r in vault.raw_document_table(spark, root).collect()}
    assert set(rows) == {0, 2}
    assert tuple(rows[0])[1:] == ("Title", "2025-01-02", "", "Two", "", "# Title \n\n## Summary\n\nShort.", "Short.", "Long text")
    assert (rows[2].title, rows[2].content, rows[2].transcript) == ("c", "plain", "")


def test_blocks_and_their_parents(spark, notes):
    root = notes(("program_x", "day_01_a.md", "---\nk: v\n---\n\n# Day\nVideo URL: https://v.example/1 now\n- a\n  - b\n    - c\n  - d\n\n- e\n1. one"))
    got = [(r.line_no, r.type, r.text, r.url, r.parent_line) for r in corpus.document_blocks(spark, root).orderBy("line_no").collect()]
    assert got == [(1, "heading_1", "Day", None, None), (2, "paragraph", "Video URL: https://v.example/1 now", "https://v.example/1", None),
                   (3, "bullet", "a", None, None), (4, "bullet", "b", None, 3), (5, "bullet", "c", None, 4), (6, "bullet", "d", None, 3),
                   (8, "bullet", "e", None, None), (9, "numbered", "one", None, None)]


def test_spans_of_a_line(spark, notes):
    root = notes(("transcripts", "t.md", "# Top\n\nA **bold** and *slanted* — end\n- x*y"))
    got = [(r.line_no, r.type, r.text, r.bold, r.italic) for r in corpus.span_table(spark, root).orderBy("line_no", "span_no").collect()]
    assert got == [(3, "paragraph", "A ", False, False), (3, "paragraph", "bold", True, False), (3, "paragraph", " and ", False, False),
                   (3, "paragraph", "slanted", False, True), (3, "paragraph", " - end", False, False), (4, "bullet", "x", False, False), (4, "bullet", "y", False, False)]


def test_headers_are_replaced_and_text_stays(spark, notes):
    root = notes(("transcripts", "t.md", "# Old\n**Title:** Hope\n**Speaker/Author:** Ann\n\n**Main Point 1:**\nText one\n"))
    text = corpus.normalize_headers(spark, root).head().text
    assert text.startswith("# Hope\n") and "**Speaker/Author:** Ann" in text and text.endswith("\n\n**Main Point 1:**\nText one\n") and "# Old" not in text


def test_captions_become_text(spark, tmp_path):
    vtt = "WEBVTT\nKind: captions\n\n1\n00:01 --> 00:02\n<c>Hello</c> there\nHello there\n00:02 --> 00:03\nyou\n"
    rows = [("v", "en", "old", DAY), ("v", "en", vtt, DAY + dt.timedelta(1)), ("w", "en", "", DAY)]
    spark.createDataFrame(rows, "video_id string, lang string, vtt string, fetched_at timestamp").write.parquet(f"{tmp_path}/caption_files.parquet")
    assert {tuple(r) for r in feed.clean_captions(spark, str(tmp_path)).collect()} == {("v", "1 Hello there you", 4), ("w", "", 0)}


def test_profiles_compare_and_merge(spark, tmp_path):
    old, new = {"tone": "dry wit", "pace": "slow", "transitions": ["a", "b"]}, {"tone": "warm", "pace": "fast", "transitions": ["b", "a"]}
    rows = [("x", 1, DAY, json.dumps(old)), ("x", 2, DAY, '{"cut'), ("x", 3, DAY, json.dumps(new))]
    spark.createDataFrame(rows, "author_id string, version int, saved_at timestamp, profile string").write.parquet(f"{tmp_path}/voice_profiles.parquet")
    changes = {r.field: (r.version, r.change, r.old_words, r.new_words) for r in household.profile_diff(spark, str(tmp_path)).collect()}
    assert changes["tone"] == (3, "updated", 2, 1) and changes["pace"] == (3, "updated", 1, 1)
    merged = {r.field: (json.loads(r.value), r.replaced) for r in household.merge_profile(spark, str(tmp_path)).collect()}
    assert merged["tone"] == ("warm", True) and merged["pace"] == ("slow", False)


def test_a_month_repeats_no_meal_and_joins_the_log(spark, small):
    rows = plans.month_meal_plan(spark, small).collect()
    meals = [(r.owner_id, r.meal.strip().lower(), r.week_no) for r in rows]
    assert rows and len({m[:2] for m in meals}) == len(set(meals))
    assert all(r.week_of.weekday() == 0 for r in rows)


def test_audit_reports_have_a_section_for_each_status(spark):
    from quire.operators.corpus import workout_audit_report
    rows = [("program_a", "day_01.md", "complete", None), ("program_a", "day_02.md", "empty", "no text")]
    (report,) = workout_audit_report(spark.createDataFrame(rows, "collection string, filename string, status string, detail string")).collect()
    assert report.text.index("## empty (1)\n\n- day_02.md: no text") < report.text.index("## complete (1)\n\n- day_01.md") < report.text.index("- incomplete: 1")
