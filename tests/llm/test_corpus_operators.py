"""Every corpus operator on small rows made up here, against brute force, a round trip or held-out accuracy.

The rows include nulls, empty and very long texts, ties, repeated rows and clashing column names.
"""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quire.llm import (language, main_text, metric_search, mixture, near_duplicates, packing, set_join, set_links,
                       sketches, token_counts, url_rules, web_archive)
from quire.llm.components import components
from quire.llm.ragged import shingle_sets

# made-up texts: special strings, repeated symbols, several scripts, odd white space
TEXTS = [None, "", " ", "a  b", "x<|endoftext|> y", "aaaaaaaaaaaaa", "it's we'll\n\n ok", "日本語 🎉🎉", "tab\t\tx  ", "12 345...",
         "word " * 3000, "ab" * 4000, "a b c d", "a b c d", "\x1c \x85 y"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_tokens int").repartition(3)


def ids_of(tokenizer):
    return [e.ids for e in Tokenizer.from_file(tokenizer).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_token_counts_equal_the_tokenizer(docs, tokenizer):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(docs, "doc_id", "text", tokenizer).collect()}
    assert got == {i: (len((t or "").encode()), len(x)) for i, (t, x) in enumerate(zip(TEXTS, ids_of(tokenizer)))}
    assert token_counts.count_tokens(docs.limit(0), "doc_id", "text", tokenizer).count() == 0


def test_packing_holds_every_id_once(docs, tokenizer):
    pieces = packing.token_pieces(docs, "doc_id", "text", tokenizer, 64, 2)
    rows = packing.pack(pieces, 64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append(r)
    for held in sequences.values():
        held.sort()
        assert [o for o, _ in held] == list(np.cumsum([0] + [n for _, n in held])[:-1]) and sum(n for _, n in held) <= 64
    for i, x in enumerate(ids_of(tokenizer)):
        x = np.array([*x, 2], "<u4")
        own = sorted(texts[i], key=lambda r: r.piece)
        assert sum(r.length for r in own) == len(x) and all(r.length == 64 for r in own[1:])
        assert all(zlib.crc32(x[r.start:r.start + r.length].tobytes()) == r.ids_crc32 for r in own)
    assert len(sequences) <= -(-sum(r.length for r in rows) // 64) + 1


def test_packing_takes_long_white_space(spark, tokenizer):
    texts = ["a" + 2_000_000 * " " + "b", "a" + 2_000_000 * "\n" + "b", 1_100_000 * " "]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = defaultdict(dict)
    for r in packing.token_pieces(df, "doc_id", "text", tokenizer, 1 << 16, 2).collect():
        got[r.doc_id][r.start] = r.length, r.ids_crc32
    library = Tokenizer.from_file(tokenizer)
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        assert sum(n for n, _ in got[i].values()) == len(ids)
        assert all(zlib.crc32(ids[start:start + n].tobytes()) == crc for start, (n, crc) in got[i].items())


def test_crossover_keeps_a_valid_packing():
    import random
    sizes = [random.Random(3).randint(1, 90) for _ in range(300)]
    bins = packing.evolve(sizes, 100, [], 1)
    again = packing.evolve(sizes, 100, [bins, packing.evolve(sizes, 100, [], 2)], 3)
    filled = defaultdict(int)
    for b, s in zip(again, sizes):
        filled[b] += s
    assert max(filled.values()) <= 100 and len(filled) <= len(set(bins))


def test_packing_an_empty_table(docs, tokenizer):
    assert packing.pack(packing.token_pieces(docs.limit(0), "doc_id", "text", tokenizer, 64, 2), 64).count() == 0


def brute_groups(texts, width, percent):
    sets = {}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k:k + width]) for k in range(len(w) - width + 1)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                    group[i] = group[j] = min(group[i], group[j])
    return group


@pytest.mark.parametrize("cluster", [400, 2])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, cluster):
    """With a small limit on clusters, the way for large ones gives the same groups."""
    monkeypatch.setattr(set_links, "CLUSTER", cluster)
    monkeypatch.setattr(set_links, "CENTRAL", 2)
    monkeypatch.setattr(set_links, "BLOCK", 300)
    rng = np.random.default_rng(5)
    base = [f"w{k}" for k in range(120)]
    texts = [None, "", " \n", "One two", "one TWO", "one two three"]
    for edits in [0, 1, 1, 2, 3, 3, 4, 5, 6, 8, 10, 12]:
        words = list(base)
        for at in rng.integers(0, 120, edits):
            words[at] = f"x{rng.integers(1 << 30)}"
        texts.append(" ".join(words))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.group_near_duplicates(df, "doc_id", "text", 3, 85).collect()}
    assert got == brute_groups(texts, 3, 85)


@pytest.mark.parametrize("lookups, steps", [(1 << 30, 1), (100, 3)])
def test_many_short_sets_are_compared_in_one_task(spark, monkeypatch, lookups, steps):
    """A cluster of more sets than usual is compared at once if that takes few lookups; the groups are the same either way."""
    taken, linked = [], set_links._linked
    monkeypatch.setattr(set_links, "CLUSTER", 2)
    monkeypatch.setattr(set_links, "LOOKUPS", lookups)
    monkeypatch.setattr(set_links, "_linked", lambda meetings, percent, name: taken.append(name) or linked(meetings, percent, name))
    words = [f"w{k}" for k in range(40)]
    texts = [" ".join([*words, f"x{i}"]) for i in range(9)]
    rows = [*enumerate(texts), (3, texts[3]), (3, "other"), (None, texts[0]), (20, None), (21, "")]
    got = near_duplicates.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 3, 85)
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got.collect()), key=str) == sorted(
        [*((i, 0, i == 0) for i in range(9)), (3, 0, False), (3, 3, True), (None, None, True), (20, 20, True), (21, 21, True)], key=str)
    assert len(taken) == steps


def test_buckets_of_one_set_are_left_out_early(spark, monkeypatch):
    rows, cut = {}, set_links.cut_lineage

    def counted(df, name):
        out = cut(df, name)
        rows[name] = out.count()
        return out

    monkeypatch.setattr(set_links, "cut_lineage", counted)
    texts = [" ".join(f"w{i}x{k}" for k in range(30)) for i in range(50)]
    df = spark.createDataFrame([*enumerate(texts), (50, texts[7] + " more")], "doc_id long, text string")
    got = near_duplicates.group_near_duplicates(df, "doc_id", "text", 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {**{i: i for i in range(50)}, 50: 7}
    assert 2 <= rows["spread"] < 100  # of 16 buckets for every text


def test_texts_that_share_an_id_stay_apart(spark):
    """Document 7 stands for two texts, each of which has copies."""
    one, other = (" ".join(f"{x}{k}" for k in range(40)) for x in "ab")
    df = spark.createDataFrame([(3, one), (7, one), (7, other), (9, other), (7, other), (8, "alone")], "doc_id long, text string")
    for rows in (near_duplicates.group_near_duplicates(df, "doc_id", "text"), set_join.join_similar_sets(df, "doc_id", "text")):
        assert sorted((r.doc_id, r.component_id) for r in rows.collect()) == [(3, 3), (7, 3), (7, 7), (7, 7), (8, 8), (9, 7)]


def few_changes(rng, sizes):
    """Texts of words in which few are replaced, many of them copies that differ in one place."""
    texts = []
    for size in sizes:
        base = [f"w{rng.integers(1 << 30)}" for _ in range(size)]
        for edits in [0, 0, 1, 1, 1, 2, 3]:
            words = list(base)
            for at in rng.integers(0, size, edits):
                words[at] = f"x{rng.integers(1 << 30)}"
            texts.append(" ".join(words[:size - rng.integers(0, 2)]))
    return texts


@pytest.mark.parametrize("width, percent, most", [(1, 90, 48), (1, 80, 12), (3, 90, 48), (2, 85, 0)])
def test_joined_sets_equal_all_pairs(spark, monkeypatch, width, percent, most):
    """Whichever sets count as small."""
    monkeypatch.setattr(set_join, "MOST_SMALL", most)
    monkeypatch.setattr(set_join, "SHORT", 8 if width == 3 else 3)
    texts = [None, "", " \n", "One two", "one TWO", "one two three", *few_changes(np.random.default_rng(6), [2, 9, 10, 11, 17, 19, 20, 21, 29, 40, 60, 150])]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r.component_id for r in set_join.join_similar_sets(df, "doc_id", "text", width, percent).collect()}
    assert got == brute_groups(texts, width, percent)


def test_small_sets_are_chosen_by_cost():
    assert set_join.largest_small({10: 1000, 19: 1000}, 90) >= 19  # a subset for each word left out costs less than comparing
    assert set_join.largest_small({40: 1000}, 80) < 40  # millions of subsets


def test_levels_of_shingles(spark):
    """Rare shingles are listed before common ones."""
    # made-up words: each is in twice as many texts as the one before
    df = spark.createDataFrame([(" ".join(f"w{k}" for k in range(8) if i < 1 << k),) for i in range(128)], "text string").repartition(3)
    table = set_join.shingle_levels(df, "text", 1, 255)
    places = [int(shingle_sets(pa.array([f"w{k}"]), 1)[0][0]) >> 64 - set_join.LEVEL_BITS for k in range(8)]
    assert [table[p >> 1] >> (0 if p & 1 else 4) & 15 for p in places] == list(range(8))


def test_near_duplicates_of_an_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates.group_near_duplicates(df, "doc_id", "text").count() == set_join.join_similar_sets(df, "doc_id", "text").count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").repartition(7)
    assert {(r.id, r.component) for r in components(links).collect()} == {(i, 0) for i in range(1, 200)}


def test_search_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-9, 10, (400, 6))
    vectors[50:120] = vectors[3]  # one vector many times
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)] + [(1000, None), (1001, [1.0, None] * 3), (1002, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>")
    got = {(r.query_id, r.rank, r.vec_id, r.score) for r in metric_search.largest_products(df, "vec_id", "v", df.vec_id % 20 == 0, 5).collect()}
    expected = set()
    for q in range(0, 400, 20):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(400) if i != q)[:5]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    assert got == expected


def test_search_keeps_few_of_many_ties():
    """Each query's best vector occurs 60,000 times; what is kept doesn't grow with that."""
    import tracemalloc
    rng = np.random.default_rng(3)
    vectors = np.vstack([np.tile([9.0, 9, 9, 9], (60_000, 1)), rng.integers(-9, 9, (4_000, 4)).astype(float)])
    ids = rng.permutation(len(vectors))
    longest = (vectors * vectors).sum(1).max()
    tree = metric_search.Tree(list(metric_search.build_pages(ids, vectors, longest)), longest)
    tracemalloc.start()
    query, found, score = tree.search(np.arange(-300, 0), np.tile([1.0, 2, 1, 2], (300, 1)), 5)
    assert tracemalloc.get_traced_memory()[1] < 64 << 20
    tracemalloc.stop()
    assert found.reshape(300, 5).tolist() == [sorted(ids[:60_000].tolist())[:5]] * 300 and set(score) == {54}


def test_search_avoids_most_products_of_clustered_vectors():
    rng = np.random.default_rng(3)
    middles = rng.integers(-300, 300, (60, 16))
    vectors = (middles[rng.integers(0, 60, 20_000)] + rng.integers(-5, 6, (20_000, 16))).astype(float)
    longest = (vectors * vectors).sum(1).max()
    tree = metric_search.Tree(list(metric_search.build_pages(np.arange(20_000), vectors, longest)), longest)
    for i in range(0, 20_000, 1000):
        tree.search(np.array([i]), vectors[i:i + 1], 5)
    assert tree.computed < 0.2 * 20 * 20_000


def test_archives_round_trip(spark):
    # made-up pages: copies, an empty and a missing one, a line break in the URL
    pages = [(1, "http://a/", "<p>é</p>", 1), (2, "http://b/", "<p>é</p>", 1), (3, None, "", 1), (4, "http://c/\nx", None, 1), (5, "http://d/", "x" * 300_000, 1)]
    index = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string, offset int").repartition(2), "page_id", "url", "html")
    got = {r.page_id: r for r in web_archive.read_records(index).collect()}
    for i, url, html, _ in pages:
        data = (html or "").encode()
        assert (got[i].url, got[i].payload_bytes) == (url, len(data))
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (got[i].record_type, got[i].refers_to) == {1: ("revisit", 2), 3: ("revisit", 4)}.get(i, ("response", None))
        assert got[i].payload is None if got[i].refers_to else bytes(got[i].payload) == data
    assert web_archive.read_records(index.filter("page_id = 5")).count() == 1


def test_archived_pages_without_an_id(spark):
    pages = spark.createDataFrame([(None, "http://a/", "one"), (4, "http://b/", "one"), (None, None, "two")], "page_id long, url string, html string")
    got = web_archive.read_records(web_archive.write_archives(pages, "page_id", "url", "html")).collect()
    assert sorted((r.page_id or 0, r.url or "", r.record_type, r.refers_to) for r in got) == [(0, "", "response", None), (0, "http://a/", "revisit", 4), (4, "http://b/", "response", None)]


def test_language_of_held_out_texts(spark):
    rng = np.random.default_rng(2)
    syllables = {"aa": ["ka", "ti", "mo", "re"], "bb": ["sch", "ung", "der", "ein"]}  # two made-up languages
    make = lambda k: " ".join("".join(rng.choice(syllables[k], 3)) for _ in range(30))
    learned = spark.createDataFrame([(i, make(k), k) for i, k in enumerate(["aa", "bb"] * 40)], "doc_id long, text string, lang string")
    trees = language.learn(learned, "doc_id", "text", "lang")
    rows = [(i, make(k), k) for i, k in enumerate(["aa", "bb"] * 20)] + [(90, None, "und"), (91, "12 !", "und"), (92, "", "und")]
    got = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, score string"), "text", trees).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {i: k for i, _, k in rows} and all(0 <= r.score <= 1 for r in got)
    assert language.learn(learned.limit(0), "doc_id", "text", "lang") is None
    # the probabilities of all bytes after a context sum to one
    assert np.allclose(np.exp2(-trees.bits.reshape(-1, trees.width, 2)).sum(1), 1, atol=1e-4)


def test_main_text_leaves_out_furniture(spark):
    # made-up pages of one site; the tag line has no telling name, but is the same on all of them
    page = lambda i: (f"<html><head><title>T{i}</title></head><body><nav><a href='/'>Home</a></nav><div class='x1'>Our motto</div><div class='story'><h1>Title {i}</h1>"
                      f"<p>First &amp; best{i}<br>line<p>Second  {i}</div><div id='comments'>Nice {i}</div><script>if (a<b) '</p>'</script><footer>&copy; us</footer>")
    rows = [(i, "http://site.org/a", page(i)) for i in range(30)] + [(90, None, None), (91, "x", ""), (92, "http://b/", "<p>un<b>closed")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html").collect()}
    assert got == {i: f"Title {i}\n\nFirst & best{i} line\n\nSecond {i}" for i in range(30)} | {90: "", 91: "", 92: "unclosed"}


def main_texts(spark, rows):
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    return {r.page_id: r.text for r in main_text.extract_main_text(df, "page_id", "url", "html").collect()}


def test_main_text_in_wrappers_named_after_furniture(spark):
    # made-up pages of one host for each wrapper
    wraps = ["<div class='content-sidebar-wrap'><article>%s</article></div>", "<div class='layout has-sidebar'><div>%s</div></div>", "<div id='sidebar'><main>%s</main></div>",
             "<div class='widget'><div>%s</div></div>", "<div class='ads'><article>%s</article></div>"]
    aside = "<div class='sidebar'>About us</div><div class='comment-list'><p>Nice %d</div>"
    rows = [(100 * k + i, f"http://site{k}.org/{i}", wrap % f"<p>Story {i}</p><div class='related'><article>Other {i}</article></div>" + aside % i) for k, wrap in enumerate(wraps) for i in range(20)]
    got = main_texts(spark, rows)
    assert all(got[i] == f"Story {i % 100}" for i in got if i // 100 in (0, 4))
    assert all(t.startswith(f"Story {i % 100}") and "About" not in t and "Nice" not in t for i, t in got.items())


def test_main_text_of_pages_with_ids_of_their_own(spark):
    # made-up pages; only the motto repeats
    page = "<body class='postid-%d'><div id='post-%d' class='text'><p>Story %d</p><div class='x'>Our motto</div></div><div id='comment-%d'>Nice %d</div>"
    rows = [(i, "http://site.org/", page % ((i,) * 5)) for i in range(40)]
    assert main_texts(spark, rows) == {i: f"Story {i}" for i in range(40)}
    nodes = main_text.outvoted(spark.createDataFrame(rows, "page_id long, url string, html string"), "url", "html").head().nodes
    assert len(nodes) == 1  # however many pages the host has


def test_main_text_of_pages_with_an_open_head(spark):
    # made-up pages; all but the last two are valid
    pages = ["<html><head><title>T</title><body><p>Story", "<head><meta charset=utf-8><title>T</title><p>Story", "<head><title>T</title>\n<b>Story</b>", "<title>T</title><p>Story",
             "<head><title>T</title><noscript><div>N</div></noscript><style>p{}</style></head><body><p>Story", "<head><noscript><div>N<body><p>Story", "<head><title>T</title>Story</head>"]
    assert main_texts(spark, [(i, f"http://site{i}.org/", page) for i, page in enumerate(pages)]) == dict.fromkeys(range(len(pages)), "Story")


def test_main_text_without_hints(spark):
    """Menus and adverts go by their entropy alone, also on hosts with one page."""
    # made-up pages, each on a host of its own
    menus, adverts = ["Home", "News", "Sport", "About"], ["Buy now", "Great offers", "Only today"]
    page = lambda i: (f"<body><nav><ul>{''.join(f'<li><a href=/>{m}</a>' for m in menus)}</ul></nav><div class='ad'>{adverts[i % 3]}</div>"
                      f"<div class='t'><h1>Title {i}</h1><p>First {i}</p><p>Second {i}</p></div>")
    df = spark.createDataFrame([(i, f"http://site{i}.org/", page(i)) for i in range(200)], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df, "page_id", "url", "html", main_text.Hints(set(), set(), set())).collect()}
    assert got == {i: f"Title {i}\n\nFirst {i}\n\nSecond {i}" for i in range(200)}
    tree = main_text.style_tree(df, "url", "html").collect()
    assert len(tree) == 200 * 4 and all(0 <= r.importance <= 1 for r in tree)


def test_main_text_keeps_lines_and_topics_whole(spark):
    # made-up articles: what stands within a line, and sections named for their topic
    cases = {"<p>One<script>x</script> line<noscript><div>N</div></noscript> of <svg><path d=''/><text>T</text></svg><button>Go</button>text</p>": "One line of text",
             "<p>Before <span class='ad'>buy <span>now</span>!</span>after</p>": "Before after", "<p>Open <span class='ad'>buy<p>Next": "Open\n\nNext",
             "<section id='related-work'><h2 id='social-impact'>Impact</h2><p>Text</p></section>": "Impact\n\nText",
             "<p>Text</p><section id='related-posts'>Other</section><section id='comments'>Nice</section>": "Text", "<p>a<meta content=x>b<hr>c": "ab\n\nc"}
    assert main_texts(spark, [(i, f"http://site{i}.org/", f"<article>{page}</article>") for i, page in enumerate(cases)]) == dict(enumerate(cases.values()))


def test_longest_rule_wins(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow")], "host string, path string, verdict string")
    cases = {"http://A.com/en/x?q#f": ("a.com/en/", "block"), "http://w.a.com/en/": ("w.a.com/en/", "allow"), "http://ba.com/en/": ("com/", "allow"),
             "http://a.com": (None, "none"), "a.com/en/": (None, "none"), "": (None, "none"), None: (None, "none"), "ftp://x.a.com/en/?://": ("a.com/en/", "block")}
    df = spark.createDataFrame([(u, "old") for u in cases], "url string, verdict string")
    assert {r.url: (r.rule, r.verdict) for r in url_rules.judge_urls(df, "url", rules, "none").collect()} == cases


def test_water_filling_and_taken_words(spark):
    assert mixture.fill_targets([{"source": "a", "size": 10, "weight": 5}, {"source": "b", "size": 100, "weight": 1}], 60, 2) == {"a": 20.0, "b": 40.0}
    rows = [(i, "w " * (i % 7), "abc"[i % 3] if i % 11 else None, 1) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, target int").repartition(4)
    mix = lambda: mixture.mix_sources(df, "doc_id", "source", mixture.words("text"), [5.0, 2.0, 1.0], 1.5, 2.0)
    got = mix().collect()
    taken, target = defaultdict(int), {}
    for r in got:
        assert r.size == r.doc_id % 7 and r.taken <= 2 * r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert len(got) == 400 and all(abs(taken[s] - t) <= 1 for s, t in target.items())
    assert {(r.doc_id, r.taken) for r in mix().collect()} == {(r.doc_id, r.taken) for r in got}
    repeated = mixture.repeat_documents(mix(), "text", ["doc_id", "text"]).collect()
    assert sum(len(r.text.split()) for r in repeated) == sum(taken.values())


def test_fingerprints(spark):
    rng = np.random.default_rng(4)
    long = lambda: " ".join(str(x) for x in rng.integers(0, 1 << 30, 400))
    texts = [long(), long(), "", None, "é", long(), "short one"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in sketches.fingerprint_documents(df, "doc_id", "text").collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[i - 1] or ""
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())
    assert 0.2 < got[1].near_edited < 0.5 and got[1].near_next < 0.05
    whole, part = (sketches.sketches([t.encode()])[0] for t in (texts[0] + texts[1], texts[1]))
    assert sketches.containment(part, whole) > 0.95 and (sketches.from_text(sketches.to_text(part)) == part).all()
