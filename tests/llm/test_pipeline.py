"""The pipeline from documents to packed sequences, on rows made up here."""

from collections import Counter

import corpus_pipeline
from quire.llm import jobs, mixture


def test_stages_keep_clean_documents(spark):
    text = lambda k: " ".join(f"word{k}x{i}" for i in range(40))
    rows = [(i, text(i), "en", f"s{i % 2}", 1) for i in range(20)] + [(30, text(3), "en", "s0", 1), (31, None, None, None, None), (32, "12 34", "en", "s1", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    named = corpus_pipeline.identified(spark, docs, "")
    assert named.columns == docs.columns and {r.doc_id for r in named.collect()} == {*range(20), 30}
    kept = corpus_pipeline.distinct(spark, named.union(named.filter("doc_id = 5")), "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(20))
    mixed = corpus_pipeline.mixed(spark, kept, "")
    assert mixed.columns == docs.columns
    assert {r.doc_id for r in corpus_pipeline.packed(spark, mixed, "").collect()} == {r.doc_id for r in mixed.collect()}


def test_no_text_is_lost_to_another_of_its_id(spark):
    one, other = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    docs = spark.createDataFrame([(3, one, "en", "s", 1), (7, one, "en", "s", 1), (7, other, "en", "s", 1), (7, other, "en", "s", 1)], "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted((r.doc_id, r.text) for r in corpus_pipeline.distinct(spark, docs, "").collect()) == [(3, one), (7, other)]


def test_mixing_gives_whole_documents(spark):
    """Also where many documents have no id, or the same one."""
    rows = [(None if i % 3 else 7, f"title {i}\n\n" + "word " * 48, "en", f"s{i % 3 // 2}", 1) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    got = corpus_pipeline.mixed(spark, docs, "").collect()
    assert {r.text for r in got} <= {text for _, text, *_ in rows}
    # all have 50 words, so targets can be counted in documents
    targets = mixture.fill_targets([{"source": "s0", "size": 200, "weight": jobs.WEIGHTS[0]}, {"source": "s1", "size": 100, "weight": jobs.WEIGHTS[1]}], jobs.SHARE * 300, jobs.EPOCHS)
    taken = Counter(r.source for r in got)
    assert all(abs(taken[s] - n) <= 0.5 for s, n in targets.items())
