"""Runs of chunks: what a stream's state keeps instead of single chunks.

A run covers consecutive seq numbers of one loudness whose capture times are evenly spaced, so every chunk's
capture time can still be told. Runs grow in number with changes of loudness, lost chunks and jumps of the clock.
"""

from __future__ import annotations

from bisect import bisect_right
from typing import NamedTuple

from quire.functions.shipping import ship_module


class Run(NamedTuple):
    first: int
    last: int
    quiet: bool
    captured: int  # of the first chunk, in microseconds
    step: int  # between the capture times of neighbours; 0 for a single chunk

    def captured_at(self, seq: int) -> int:
        return self.captured + self.step * (seq - self.first)

    def part(self, first: int, last: int) -> Run:
        return Run(first, last, self.quiet, self.captured_at(first), self.step if last > first else 0)


def add_chunks(runs: list[Run], chunks: list[tuple[int, bool, int]]) -> list[Run]:
    """The runs after more chunks (seq, quiet, captured) arrived; of deliveries with one seq the first captured holds."""
    first = {}
    for seq, quiet, captured in chunks:
        if seq not in first or captured < first[seq].captured:
            first[seq] = Run(seq, seq, quiet, captured, 0)
    starts, pieces, replaced = [r.first for r in runs], [], {}
    for seq, chunk in first.items():
        i = bisect_right(starts, seq) - 1
        if i >= 0 and seq <= runs[i].last:
            if chunk.captured >= runs[i].captured_at(seq):
                continue
            replaced.setdefault(i, []).append(seq)
        pieces.append(chunk)
    for i, run in enumerate(runs):
        at = run.first
        for seq in [*sorted(replaced.get(i, [])), run.last + 1]:
            if at < seq:
                pieces.append(run.part(at, seq - 1))
            at = seq + 1
    return _joined(sorted(pieces))


def _joined(pieces: list[Run]) -> list[Run]:
    out = []
    for piece in pieces:
        if out and out[-1].last + 1 == piece.first and out[-1].quiet == piece.quiet:
            before = out[-1]
            step = piece.captured - before.captured_at(before.last)
            if all(r.first == r.last or r.step == step for r in (before, piece)):
                out[-1] = Run(before.first, piece.last, piece.quiet, before.captured, step)
                continue
        out.append(piece)
    return out


def quiet_stop(runs: list[Run], length: int) -> int | None:
    """The seq of the chunk that completes ``length`` quiet ones in a row; lost chunks don't interrupt them."""
    n = 0
    for run in runs:
        if not run.quiet:
            n = 0
        elif n + run.last - run.first + 1 >= length:
            return run.first + length - n - 1
        else:
            n += run.last - run.first + 1
    return None


def complete_to(runs: list[Run], seq: int) -> bool:
    """Whether every chunk from 1 to ``seq`` is there."""
    at = 1
    for run in runs:
        if run.first != at:
            return False
        at = run.last + 1
        if at > seq:
            return True
    return False


ship_module(__name__)
