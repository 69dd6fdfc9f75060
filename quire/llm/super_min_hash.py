"""SuperMinHash signatures of many sets at once.

Every element of a set visits the slots in a random order of its own and brings
to the k-th slot it visits a random number between k and k + 1; a slot keeps
the smallest number it is brought. As the slots of one element are drawn
without repetition, signatures vary less than with independent permutations.
A set is finished after k visits if no slot holds more than k, as later visits
only bring larger numbers, so large sets need little more than one visit.
"""

from __future__ import annotations

import numpy as np

from quire.llm.ragged import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, at: np.ndarray, slots: int) -> np.ndarray:
    """One row per set: set i has the 64-bit hashes ``elements[at[i]:at[i + 1]]``.

    Two sets agree in a slot with a probability equal to their Jaccard similarity. All slots of an empty
    set hold the largest number.
    """
    n = len(at) - 1
    values = np.full(n * slots, np.iinfo(np.uint64).max, np.uint64)
    owner = np.repeat(np.arange(n), np.diff(at))
    order = None
    steps = _STEP * np.arange(1, slots + 1, dtype=np.uint64)
    for visit in range(slots):
        drawn = mix(elements + steps[visit])
        # the upper half of the number chooses among the slots not yet visited, the lower half is brought there
        pick = visit + ((drawn >> np.uint64(32)) * np.uint64(slots - visit) >> np.uint64(32)).astype(np.int64)
        if visit == 0:
            slot = first = pick
        else:
            rows = np.arange(len(order))
            slot = order[rows, pick].astype(np.int64)
            order[rows, pick] = order[:, visit]
        np.minimum.at(values, owner * slots + slot, np.uint64(visit << 32) | (drawn & np.uint64(0xFFFFFFFF)))
        unfinished = values.reshape(n, slots).max(1) >= np.uint64((visit + 1) << 32)
        stay = unfinished[owner]
        if not stay.any():
            break
        if visit == 0:
            first = first[stay]
            order = np.tile(np.arange(slots, dtype=np.int16), (len(first), 1))
            order[np.arange(len(first)), first] = 0
        elif not stay.all():
            order = order[stay]
        elements, owner = elements[stay], owner[stay]
    return values.reshape(n, slots)
