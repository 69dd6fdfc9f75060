"""Passages, playlist history, recipe starches and signature phrases on made-up rows, against plain versions or known results."""

import datetime as dt
import json
import math
import random
import re

from quire.operators import corpus as C
from quire.operators import feed as Fd
from quire.plans import starches as St

DAY = dt.datetime(2025, 3, 1)


def test_passages_count_once_where_references_overlap(spark):
    dictionary = [("orrin", "ORR"), ("orr", "ORR"), ("1 vandor", "1VA"), ("vandor", "VAN"), ("song of reeds", "SOR"), ("of", "OF")]
    texts = {1: "Orrin 3; ORR. 03", 2: "1 Vandor 4, vandor\n5 and orr 1 vandor 7", 3: "song of reeds 2 of 3", 4: "xorrin 3 orrin 3b orrin3 _orr 4 orr 5é",
             5: "", 6: None, 7: "orrin 000", 8: "vandor 1 vandor 1 vandor 2"}
    got = {(r.note_id, r.code, r.chapter): r.n_mentions for r in C.passage_index(
        spark.createDataFrame(list(texts.items()), "note_id long, text string"),
        spark.createDataFrame(dictionary, "alias string, code string")).collect()}
    assert got == {(1, "ORR", "3"): 2, (2, "1VA", "4"): 1, (2, "VAN", "5"): 1, (2, "1VA", "7"): 1, (3, "SOR", "2"): 1, (3, "OF", "3"): 1,
                   (7, "ORR", "0"): 1, (8, "1VA", "1"): 1, (8, "VAN", "2"): 1}


def test_passages_in_odd_rows(spark):
    texts = [(1, "orrin 3. See vandor 4"), (1, "orrin 3. See vandor 4"), (1, "and again, as told before, orrin 3"), (None, "orrin 5"), (2, None), (3, ""), (4, "3 4 5"),
             (5, "2 vandor 2 vandor 2"), (6, "orrin.\n\t07, orrin . 8 orrin  vandor 9, \u00e9orrin 1 ORRIN 1\u0663 1"), (7, "\u0130 1 x 2 \U0001f600 orrin 12")]
    dictionary = [("orrin", "ORR"), ("2 Vandor", "2VA"), ("vandor", "VAN"), ("vandor 2 vandor", "VTV"), ("\u0130", "I"), ("1 x", "X")]
    index = C.passage_index(spark.createDataFrame(texts, "note_id long, text string"), spark.createDataFrame(dictionary, "alias string, code string"))
    assert {(r.note_id, r.code, r.chapter): r.n_mentions for r in index.collect()} == {
        (1, "ORR", "3"): 2, (1, "VAN", "4"): 1, (None, "ORR", "5"): 1, (5, "VTV", "2"): 1, (6, "ORR", "7"): 1, (6, "VAN", "9"): 1,
        (7, "X", "2"): 1, (7, "ORR", "12"): 1}
    # every search reads all texts, and there are two: for the numbers and for the words before them
    plan = index._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"regexp_\w+\((?:reverse\()?text#", plan)) == 2


def test_a_video_that_comes_back_starts_a_new_run(spark):
    at = lambda i: DAY + dt.timedelta(days=i)
    rows = [("p", v, at(i)) for i, held in enumerate(["ab", "a", "", "ab", "b"]) for v in held] + [("p", None, at(2)), ("p", "a", at(0)), ("q", "a", at(9))]
    known = [("video_id", "a"), ("source_url", Fd.WATCH_URL + "c"), ("source_url", "b")]
    got = Fd.playlist_history(spark.createDataFrame(rows, "playlist_id string, video_id string, fetched_at timestamp"),
                              spark.createDataFrame(known, "key string, value string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("p", "a", at(0), at(1), at(2), 2, True), ("p", "a", at(3), at(3), at(4), 1, True), ("p", "b", at(0), at(0), at(1), 1, False),
        ("p", "b", at(3), at(4), None, 2, False), ("q", "a", at(9), at(9), None, 1, True)], key=str)


def test_recipes_take_the_starch_last_served(spark):
    def note(fields, head="recommended_starch: bread\nother: 1"):
        return f"---\n{head}\n---\r\n# Soup\n```json\n{json.dumps(fields, indent=1)}\n```\nrecommended_starch: old\n```json\n{{}}\n```"

    soup = {"meal": "Soup ", "recommended_starch": "bread", "n": 1.5, "none": None, "in": {"recommended_starch": "keep", "é": ["$1"]}}
    notes = [(1, 7, "b.md", note(soup)), (2, 7, "a.md", note({"meal": "soup"})), (3, 8, "a.md", note(soup)), (4, 8, "b.md", "no block"),
             (5, 8, "c.md", None), (6, 8, "d.md", "```json\n[1]\n```"), (7, 9, "a.md", note(soup))]
    log = [(7, DAY.date(), 1, [("SOUP", "rice"), ("soup", "$2 \\ pasta")]), (7, DAY.date(), 0, [("soup", "older")]), (8, DAY.date(), 1, [("soup", "rice"), ("soup", " ")]),
           (8, DAY.date(), 2, [("stew", "rice"), (None, "rice")]), (9, DAY.date(), 1, None)]
    df = spark.createDataFrame(notes, "note_id long, owner_id long, path string, text string")
    patches = St.served_starches(spark.createDataFrame(log, "owner_id long, week_of date, entry_seq long, meals array<struct<meal: string, starch: string>>"))
    patched = St.patch_starches(df, patches)
    got = {r.note_id: r for r in patched.collect()}
    assert {i: (r.old_starch, r.new_starch) for i, r in got.items()} == {2: (None, "$2 \\ pasta"), 3: ("bread", "rice")}
    block = lambda text: text.split("```json\n")[1].split("\n```")[0]
    assert json.loads(block(got[3].text)) == {**soup, "recommended_starch": "rice"}
    assert json.loads(block(got[2].text)) == {"meal": "soup", "recommended_starch": "$2 \\ pasta"}
    expected = note(soup).replace("\r\n", "\n").replace("recommended_starch: bread", "recommended_starch: rice").replace("recommended_starch: old", "recommended_starch: rice")
    assert got[3].text.replace(block(got[3].text), "") == expected.replace(block(expected), "")
    again = {r.note_id: r.text for r in St.patch_starches(St.with_texts(df, patched), patches).collect()}
    assert again == {i: r.text for i, r in got.items()}
