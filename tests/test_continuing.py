"""Runs that go on from earlier ones, model calls that fail in part, and documents as files; all rows are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from quire.operators import corpus, enrich
from quire.sources import state


@pytest.fixture
def kept(spark, tmp_path):
    """A folder in which this test's runs keep their tables."""
    spark.conf.set(state.SETTING, f"{tmp_path}/state")
    yield
    spark.conf.unset(state.SETTING)


def test_steps_count_only_when_complete(spark, kept):
    first = spark.createDataFrame([(1,)], "id long")
    saved = state.SavedTables(spark, "things")
    ids = lambda df: sorted(r.id for r in df.collect())
    assert ids(saved.newest("all", first)) == ids(saved.with_added("more", first)) == [1]
    saved.save(more=first.selectExpr("id + 1 id"), all=first.selectExpr("id + 10 id"))
    saved.save(more=first.selectExpr("id + 2 id"))
    with pytest.raises(Exception):  # a run that breaks off after its first table
        saved.save(more=first.selectExpr("id + 3 id"), other=first.selectExpr("raise_error('lost') id"))
    again = state.SavedTables(spark, "things")
    assert ids(again.with_added("more", first)) == [1, 2, 3] and ids(again.newest("all", first)) == [11]
    assert ids(again.with_added("more", first, since="all")) == [1, 3]
    again.save(more=first.selectExpr("id + 4 id"))
    assert ids(again.with_added("more", first)) == [1, 2, 3, 5]


def test_month_plans_follow_each_other(spark, small, kept):
    from quire.jobs import plans
    before = plans.meal_log(spark, small).count()
    for _ in range(2):
        plans.month_meal_plan(spark, small, 1)
    log = plans.meal_log(spark, small)
    weeks = log.filter(F.col("confirmed_at") == plans.AS_OF).groupBy("owner_id").agg(F.sort_array(F.collect_list("week_of")).alias("weeks")).collect()
    assert weeks and log.count() == before + 2 * len(weeks)
    assert all((second - first).days == 7 for first, second in (r.weeks for r in weeks))


def test_second_inbox_run_inserts_nothing(spark, small, kept):
    from quire.jobs import writing
    run = lambda: writing.daily_inbox_catchup(spark, small, lambda note_id, content: F.lit("d")).filter("action = 'inserted'").count()
    assert run() > 0 and run() == 0


def test_broken_review_goes_on_from_its_checkpoints(spark, tmp_path, kept):
    from quire.jobs import writing
    lessons = [("long", None, "x" * 17001, None), ("fit", "y" * 13000, None, None), ("short", "z", None, None)]
    (spark.createDataFrame(lessons, "lesson_id string, final_edited string, draft string, redteam_feedback string")
     .withColumn("updated_at", F.lit("2025-01-01").cast("timestamp_ntz")).write.parquet(f"{tmp_path}/lessons.parquet"))
    spark.createDataFrame([], "lesson_id string, saved_at timestamp, state string").write.parquet(f"{tmp_path}/review_checkpoints.parquet")
    never = lambda t: F.raise_error(F.lit("asked again")).cast("string")
    run = lambda cut, analyse: {tuple(r) for r in writing.resume_lesson_reviews(spark, str(tmp_path), cut, analyse).collect()}
    with pytest.raises(Exception):  # the model is gone after the first stage
        run(lambda t: F.substring(t, 1, 5), never)
    assert run(never, F.upper) == {("long", None, "XXXXX", False, True), ("fit", "y" * 13000, "Y" * 13000, False, True), ("short", "z", None, False, False)}


def test_one_bad_text_costs_one_reply(spark, kept):
    def model(texts):
        if "bad" in texts:
            raise ValueError("can't read this")
        return [json.dumps({"n": len(t)}) for t in texts]

    df = spark.createDataFrame([(i, "bad" if i == 37 else "x" * (i % 9)) for i in range(100)], "id long, text string").coalesce(1)
    ask = lambda fn, **more: {r.id: (r.result and r.result.n, r.error) for r in enrich.enrich_rows(df, fn, "text", ["id"], "n long", waits=(), **more).collect()}
    expected = {i: (None, "ValueError: can't read this") if i == 37 else (i % 9, None) for i in range(100)}
    assert ask(model) == expected and ask(model, replies=state.SavedTables(spark, "replies")) == expected

    def gone(texts):
        raise ValueError("can't read this" if texts == ["bad"] else "asked again")
    assert ask(gone, replies=state.SavedTables(spark, "replies")) == expected


def test_a_service_that_is_down_is_not_waited_for_again():
    waits, calls = [], []

    def down(texts):
        calls.append(len(texts))
        raise TimeoutError("503")
    got = enrich.call_with_retry(down, ["a", "b", "c"], waits=(1, 2), sleep=waits.append)
    assert got == [(None, "TimeoutError: 503")] * 3 and waits == [1, 2] and calls == [3, 3, 3, 1, 2, 1, 1]
    assert enrich.call_with_retry(lambda t: t[:1], ["a", "b"]) == [("a", None), ("b", None)]


def test_nested_bullets_are_published_within_their_parent(spark):
    text = "# Day\n- a\n  - b\n    - c \"q\"\n  - d\n\ntext\n- e\n  - f"
    rows = corpus.publish_batches(spark.createDataFrame([(1, text), (2, ""), (3, None)], "note_id long, text string"), 3).collect()
    name = lambda b: (b["text"], [name(c) for c in b.get("children", [])])
    assert [(r.note_id, r.batch_no, r.n_blocks, r.first_line, r.last_line) for r in rows] == [(1, 1, 3, 1, 7), (1, 2, 1, 8, 8)]
    assert [name(b) for r in rows for b in json.loads(r.payload)] == [("Day", []), ("a", [("b", [('c "q"', [])]), ("d", [])]), ("text", []), ("e", [("f", [])])]
