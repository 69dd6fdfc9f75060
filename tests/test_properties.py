"""Laws and tolerances for the queries whose exact rows are open."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quire.jobs import feed, household, plans


def test_approx_distinct_within_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    exact = defaultdict(set)
    for r in pq.read_table(f"{root}/feed_items.parquet", columns=["channel", "video_id"]).to_pylist():
        if r["channel"] is not None and r["video_id"] is not None:
            exact[r["channel"]].add(r["video_id"])
    got = {r.channel: r.est_videos for r in feed.approx_distinct_videos(spark, root).collect()}
    assert set(got) == set(exact)
    for ch, ids in exact.items():
        n = len(ids)
        assert got[ch] == n if n < 100 else abs(got[ch] - n) <= 0.05 * n


def test_length_quantiles_rank_tolerance(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    lens = defaultdict(list)
    for r in pq.read_table(f"{root}/lessons.parquet", columns=["author_id", "draft"]).to_pylist():
        if r["draft"] is not None:
            lens[r["author_id"]].append(len(r["draft"]))
    for r in household.lesson_length_quantiles(spark, root).collect():
        xs = sorted(lens[r.author_id])
        n = len(xs)
        assert r.n == n
        tol = 0 if n <= 100 else math.ceil(0.01 * n)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol


def test_sample_feed_counts_and_determinism(spark, small):
    a = feed.sample_feed(spark, small).collect()
    b = feed.sample_feed(spark, small).collect()
    assert sorted(a) == sorted(b)
    flat = feed.flatten_feed(spark, small).filter(F.trim("description") != "").collect()
    eligible = Counter(r.playlist_id for r in flat)
    got = Counter(r.playlist_id for r in a)
    assert got == Counter({p: min(3, n) for p, n in eligible.items()})


def test_plan_never_repeats_a_title_within_a_week(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    rows = plans.weekly_meal_plan(spark, root).collect()
    per = defaultdict(list)
    for r in rows:
        per[r.request_id].append(r.meal)
    assert all(len(v) == len(set(v)) for v in per.values())
    assert all(len(v) <= 5 for v in per.values())


def test_rollup_totals_equal_parts(spark, small):
    from quire.jobs import corpus
    rows = corpus.completeness_rollup(spark, small).collect()
    overall = [r for r in rows if r.collection is None][0]
    parts = [r for r in rows if r.collection is not None]
    assert overall.total == sum(r.total for r in parts)
    assert overall.complete == sum(r.complete for r in parts)
    assert len({r.flagged_collections for r in rows}) == 1


def test_results_do_not_depend_on_partitioning(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(plans.usage_pacing(spark, small).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == sorted(plans.usage_pacing(spark, small).collect())
