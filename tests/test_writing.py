"""Search, delivery, drafts, reviews, inbox runs and documents on rows made up for the tests."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from quire.operators import delivery, drafts, search

DAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_search_scores_by_hand(spark):
    docs = spark.createDataFrame([(1, 7, "a", "Tofu tofu rice"), (2, 7, "b", "rice"), (3, 7, "c", "--"), (4, 8, "d", "tofu"), (5, 7, "e", "bean")],
                                 "note_id long, owner_id long, path string, text string")
    asked = spark.createDataFrame([(1, 7, ["TOFU", "tofu!", None]), (2, 9, ["tofu"]), (3, 7, [])], "request_id long, owner_id long, words array<string>")
    (r,) = search.search_documents(docs, asked).collect()
    weight = math.log(1 + 2.5 / 1.5) * 2 * 2.2 / (2 + 1.2 * (0.25 + 0.75 * 3 / (5 / 3)))
    assert (r.request_id, r.rn, r.note_id) == (1, 1, 1) and abs(r.score - weight) < 1e-9


def test_delivery_retries_and_resumes(spark):
    def service(note_id, batch_no, payload, tries):
        if note_id == 9:
            raise ValueError("400 invalid")
        if tries <= note_id:
            raise ConnectionError("503 busy")

    batches = spark.createDataFrame([(n, b, "x") for n in (0, 2, 5, 9) for b in (1, 2)], "note_id long, batch_no int, payload string")
    first = delivery.deliver_batches(batches, service, wait=lambda s: None).collect()
    assert {tuple(r) for r in first} == {(0, 1, "sent", 1, 0, None), (0, 2, "sent", 1, 0, None), (2, 1, "sent", 3, 3, None), (2, 2, "sent", 3, 3, None),
                                         (5, 1, "failed", 5, 15, "503 busy"), (5, 2, "not_sent", 0, 0, None), (9, 1, "failed", 1, 0, "400 invalid"), (9, 2, "not_sent", 0, 0, None)}
    again = delivery.deliver_batches(batches, service, spark.createDataFrame(first, delivery.OUTCOME), lambda s: None)
    assert {r.note_id for r in again.collect()} == {5, 9}


def test_drafts_know_what_came_before(spark):
    text = "Top\r\n**Main Point 1:** one\n**Main Point 2:** two\n**Conclusion:** end"
    notes = spark.createDataFrame([(1, text), (2, "plain"), (3, None)], "note_id long, text string")
    got = {r.note_id: (r.n_parts, r.draft) for r in drafts.draft_lessons(notes, lambda part, so_far, text: F.concat_ws("/", part, F.length(so_far), F.length(text))).collect()}
    assert got[2] == (3, "intro/0/5\n\n\n## CONCLUSION & PRAYER\n\n\nconclusion/9/0\n\n\n## REAL TALK\n\n\ndiscussion/0/5")
    assert got[1][0] == 5 and got[1][1].startswith("intro/0/67\n\nmain_point_1/10/21\n\nmain_point_2/30/21\n\n") and set(got) == {1, 2}


def test_reviews_resume_at_their_open_stage(spark):
    long, fit = "x" * 17001, "y" * 13000
    lessons = spark.createDataFrame([("a", None, long, None), ("b", long, "", "old"), ("c", fit, None, None), ("d", "short", None, "old"), ("e", long, None, "old")],
                                    "lesson_id string, final_edited string, draft string, redteam_feedback string")
    states = [("b", 1, "{}"), ("b", 2, json.dumps({"step1_complete": True, "refined_draft": "saved"})), ("c", 1, json.dumps({"step2_complete": "true"})),
              ("e", 1, json.dumps({"step1_complete": True, "step2_complete": True})), ("gone", 1, "{}"), ("a", 1, '{"step1_com')]
    saved = []
    done = drafts.resume_reviews(lessons, spark.createDataFrame(states, "lesson_id string, saved_at int, state string"), lambda t: F.substring(t, 1, 9),
                                 lambda t: F.length(t).cast("string"), lambda new: saved.append({r.lesson_id for r in new.collect()}))
    assert {tuple(r)[:5] for r in done.collect()} == {("a", "x" * 9, "9", True, True), ("b", long, "5", False, True), ("c", fit, "13000", False, True),
                                                       ("d", "short", "old", False, False), ("e", long, "old", False, False)}
    assert saved == [{"a"}, {"a", "b", "c"}]


def test_events_land_only_on_calendars_of_a_single_name(spark):
    from quire.jobs.pipelines import named_calendars
    df = spark.createDataFrame([("Family", 1), ("Family", 1), ("Personal", 2), ("Personal", 3)], "calendar_name string, calendar_id long")
    assert [tuple(r) for r in named_calendars(df).collect()] == [("family", 1, "Family")]
