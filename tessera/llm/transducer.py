"""A vocabulary as a minimal acyclic transducer: it reads a term byte by byte and puts out its ordinal.

Terms that share a beginning share its states, and so do terms that share an ending.  Every
transition carries the number of terms it skips; their sum along a term's path is the term's place
in the sorted vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np


def _shared(a: bytes, b: bytes) -> int:
    n = min(len(a), len(b))
    return next((i for i in range(n) if a[i] != b[i]), n)


class Transducer(NamedTuple):
    """Transitions sorted by ``keys`` (source state times 256, plus the byte), and which states end a term."""

    keys: np.ndarray
    targets: np.ndarray
    skips: np.ndarray
    ends: np.ndarray

    def to_bytes(self) -> list[bytes]:
        return [part.tobytes() for part in self]

    @classmethod
    def from_bytes(cls, parts: Iterable[bytes]) -> Transducer:
        return cls(*(np.frombuffer(part, kind) for part, kind in zip(parts, ("<u8", "<u8", "<i8", "?"))))

    def ordinals(self, text: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Ordinal of every term ``text[start:stop]``, -1 for terms outside the vocabulary.

        All terms advance together, one byte a step.
        """
        found = np.full(len(starts), -1, np.int64)
        if not len(self.keys):
            return found
        term, at = np.arange(len(starts)), starts
        state, skipped = np.full(len(starts), len(self.ends) - 1, np.uint64), np.zeros(len(starts), np.int64)
        while len(term):
            key = state * np.uint64(256) + text[at]
            step = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[step] == key
            term, at, step, skipped = term[known], at[known] + 1, step[known], skipped[known]
            state, skipped = self.targets[step], skipped + self.skips[step]
            over = at == stops[term]
            whole = over & self.ends[state]
            found[term[whole]] = skipped[whole]
            term, at, state, skipped = term[~over], at[~over], state[~over], skipped[~over]
        return found


def build(terms: Iterable[bytes]) -> Transducer:
    """The transducer of sorted, distinct, non-empty terms.

    Only the states along the latest term are open.  A state is closed once no later term can pass
    it, and then replaced by an equal one if there is any, so memory follows the minimal size.
    """
    closed: dict[tuple, int] = {}
    path: list[tuple[list[int], list[tuple[int, int]]]] = [([0], [])]
    last = b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            ends, steps = path.pop()
            state = closed.setdefault((ends[0], *steps), len(closed))
            path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        shared = _shared(last, term)
        close(shared)
        path.extend(([0], []) for _ in range(len(term) - shared))
        path[-1][0][0] = 1
        last = term
    close(0)
    states = [*closed, (0, *path[0][1])]  # the root comes last; every other state comes before those that lead to it
    sizes, keys, targets, skips = [], [], [], []
    for number, (ends, *steps) in enumerate(states):
        size = ends
        for byte, target in steps:
            keys.append(number * 256 + byte)
            targets.append(target)
            skips.append(size)
            size += sizes[target]
        sizes.append(size)
    return Transducer(
        np.array(keys, "<u8"), np.array(targets, "<u8"), np.array(skips, "<i8"), np.array([bool(s[0]) for s in states])
    )
