"""Hand-built rows for edge cases, laws and streams. All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quire.functions.text import slug, strip_frontmatter, title_case_runs
from quire.operators import corpus as C
from quire.operators import relational as R
from quire.operators import signal as S


def one(spark, col, value, schema="t string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).first()["r"]


def test_strip_frontmatter_cases(spark):
    c = strip_frontmatter(F.col("t"))
    assert one(spark, c, "---\na: b\n---\n\n\nbody") == "body"
    assert one(spark, c, "---\n---\ntext\n---\nmore") == "text\n---\nmore"
    assert one(spark, c, "no front matter\n---\n") == "no front matter\n---\n"
    assert one(spark, c, "---\nunclosed") == "---\nunclosed"


def test_slug_and_title_case(spark):
    assert one(spark, slug(F.col("t")), "Hello, World! Ærø") == "hello_world_r"
    long = "word " * 20
    s = one(spark, slug(F.col("t")), long)
    assert len(s) <= 50 and not s.endswith("_")
    assert one(spark, title_case_runs(F.col("t")), "WELL-MADE ÉCOLE x1y") == "Well-Made École X1Y"


def test_chunks_concatenate_to_input(spark):
    texts = ["", "a" * 1990, "b" * 1991, "ü" * 5000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "note_id long, text string")
    out = C.chunk_documents(docs).collect()
    by = {}
    for r in sorted(out, key=lambda r: (r.note_id, r.chunk_no)):
        by.setdefault(r.note_id, []).append(r.text)
    for i, t in enumerate(texts):
        assert "".join(by.get(i, [])) == t
        assert all(len(x) == 1990 for x in by.get(i, [])[:-1])


def test_bullet_nesting_matches_stack_rule(spark):
    # made-up note: bullets at mixed indents, a blank line ends the run
    text = "- a\n    - b\n  - c\n      - d\n\n- e\n  - f\nplain\n  - g"
    notes = spark.createDataFrame([(1, text)], "note_id long, text string")
    got = {r.line_no: r.parent_line for r in C.document_blocks(notes).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 3, 6: None, 7: 6, 8: None, 9: None}
    depth = {r.line_no: (r.depth, r.path) for r in C.block_tree_depth(notes).collect()}
    assert depth[4] == (2, "1/3/4")


def test_rank_within_equals_plain_window(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = [(i, rnd.choice([1, 2, 2, 2, 3, None]), base + dt.timedelta(hours=rnd.randint(0, 200))) for i in range(400)]
    df = spark.createDataFrame(rows, "event_id long, calendar_id long, start_ts timestamp")
    fast = R.bucketed_number(df, ["calendar_id"], [F.col("start_ts")], F.to_date("start_ts"), "rank", "ranking")
    plain = df.withColumn("ranking", F.rank().over(Window.partitionBy("calendar_id").orderBy("start_ts")))
    assert sorted(fast.select("event_id", "ranking").collect()) == sorted(plain.select("event_id", "ranking").collect())


def test_candidate_ranks_equal_plain_window(spark, data_dir):
    import os

    from quire.jobs import plans
    x = plans._Inputs(spark, os.path.join(data_dir, "sf0.01"))
    r = x.ranked()
    tie = F.md5(F.concat_ws("|", F.lit("0"), "request_id", "day_no", "note_id").cast("binary"))
    w = Window.partitionBy("request_id", "day_no").orderBy("score", tie, "note_id")
    plain = r.withColumn("plain", F.row_number().over(w))
    assert plain.filter(F.col("plain") != F.col("rank")).count() == 0
    assert r.count() > 0


def test_ordered_concat_assembles_in_order(spark):
    # made-up sections of two drafts, given out of order
    rows = [(1, 2, "B", "second"), (1, 1, "A", "first"), (2, 1, None, "only"), (1, 3, "C", "third")]
    df = spark.createDataFrame(rows, "doc long, pos int, head string, body string")
    got = {r.doc: r.text for r in R.ordered_concat(df, ["doc"], ["pos"], "body", "\n\n", "head").collect()}
    assert got == {1: "A\nfirst\n\nB\nsecond\n\nC\nthird", 2: "only"}
