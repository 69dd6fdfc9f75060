"""Silence found in blocks and runs, and conflicts counted without pairs, against plain versions on made-up rows."""

import datetime as dt
import random
from quire.operators import signal as S
from quire.streaming.intervals import add_chunks, quiet_stop

DAY = dt.datetime(2025, 3, 1)


def plain_stop(levels, length):
    """(seq of the stop, chunks kept) of [(seq, quiet)] in order."""
    n = 0
    for i, (seq, quiet) in enumerate(levels, 1):
        n = n + 1 if quiet else 0
        if n == length:
            return seq, i
    return None, len(levels)


def test_stops_are_the_same_however_a_stream_is_cut(spark):
    rng = random.Random(3)
    rows, expected = [], {}
    for stream in range(40):
        levels = [(q, rng.random() < rng.choice([0.8, 0.97])) for q in range(1, 150) if rng.random() > 0.1]
        rows += [(stream, q, DAY, [0.0 if quiet else 0.5]) for q, quiet in levels]
        expected[stream] = plain_stop(levels, 9)
    rows.append((99, 1, DAY, []))  # a chunk without samples isn't quiet
    expected[99] = (None, 1)
    df = spark.createDataFrame(rows, "stream_id long, seq long, captured_at timestamp, samples array<float>")
    for block in (1, 4, 9, 50, 4096):
        got = {r.stream_id: (r.stop_seq, r.n_kept) for r in S.silence_cutoff(df, run=9, block=block).collect()}
        assert got == expected, block
    assert {stop is None for stop, _ in expected.values()} == {True, False}


def test_runs_hold_what_single_chunks_would():
    rng = random.Random(8)
    for _ in range(200):
        chunks = [(q, rng.random() < 0.9, 64 * q + rng.choice([0, 0, 0, 5])) for q in range(1, 80) if rng.random() > 0.05]
        # some chunks are delivered again with other contents, before or after the first delivery
        chunks += [(q, rng.random() < 0.5, c + rng.choice([-7, 7])) for q, _, c in rng.sample(chunks, 8)]
        rng.shuffle(chunks)
        runs, first = [], {}
        for a in range(0, len(chunks), 13):
            runs = add_chunks(runs, chunks[a:a + 13])
        for q, quiet, c in chunks:
            if q not in first or c < first[q][1]:
                first[q] = (quiet, c)
        assert {q: (r.quiet, r.captured_at(q)) for r in runs for q in range(r.first, r.last + 1)} == first
        assert quiet_stop(runs, 12) == plain_stop([(q, first[q][0]) for q in sorted(first)], 12)[0]


def test_runs_grow_with_changes_of_loudness_only():
    chunks = [(q, 3000 <= q < 7000, 64_000 * q) for q in range(1, 10_001)]
    random.Random(1).shuffle(chunks)
    runs = []
    for a in range(0, len(chunks), 500):
        runs = add_chunks(runs, chunks[a:a + 500])
    assert [(r.first, r.last) for r in runs] == [(1, 2999), (3000, 6999), (7000, 10_000)]
