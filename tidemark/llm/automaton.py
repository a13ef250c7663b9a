"""A minimal acyclic automaton that numbers the words of a lexicon, looked up for many words at once.

Words that end alike share their last states.  Every edge carries how many words of the lexicon come
before those behind it, so the numbers along a word's path add up to its rank in sorted order, by
which a table beside the automaton holds the word's output.  All edges lie in one array: the edge of
state s with byte b stands at base[s] + b, and `owner` tells whose edge stands there.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


def minimal_states(words: Iterable[bytes]) -> list[tuple[bool, tuple[tuple[int, int], ...]]]:
    """States of the smallest automaton for sorted, distinct words; the start is the last of them.

    A state is whether a word ends there, and its edges as (byte, number of the next state).
    """
    numbers: dict[tuple, int] = {}
    path, last = [(False, [])], b""

    def close(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            path[-1][1].append((last[len(path) - 1], numbers.setdefault((final, tuple(edges)), len(numbers))))

    for word in words:
        shared = len(os.path.commonprefix([last, word]))
        close(shared)
        path += [(i == len(word), []) for i in range(shared + 1, len(word) + 1)]
        if not word:
            path[0] = (True, path[0][1])
        last = word
    close(0)
    return [*numbers, (path[0][0], tuple(path[0][1]))]


def _free_base(used: bytearray, labels: list[int], start: int) -> int:
    """The first place from `start` at which an edge for every label is free."""
    free = start
    while True:
        free = used.find(0, free)
        base = free - labels[0]
        if base >= 0 and not any(used[base + b] for b in labels):
            return base
        free += 1


@dataclass
class Automaton:
    """The automaton as arrays, which may lie in a memory-mapped file."""

    base: np.ndarray
    final: np.ndarray
    owner: np.ndarray
    target: np.ndarray
    skipped: np.ndarray

    @classmethod
    def compile(cls, words: list[bytes]) -> Automaton:
        """The automaton of sorted, distinct words."""
        states = minimal_states(words)
        below = []
        for final, edges in states:
            below.append(final + sum(below[to] for _, to in edges))
        room = 512 + sum(len(edges) for _, edges in states) * 2 + 256 * 64
        used, base = bytearray(room), np.zeros(len(states), np.int32)
        owner, target, skipped = np.full(room, -1, np.int32), np.zeros(room, np.int32), np.zeros(room, np.int32)
        start, size = 0, 0
        for state in sorted(range(len(states)), key=lambda s: -len(states[s][1])):
            final, edges = states[state]
            if not edges:
                continue
            if len(edges) != size:  # what was too narrow for more edges may do for fewer
                start, size = 0, len(edges)
            base[state] = at = _free_base(used, [b for b, _ in edges], start)
            start = at + edges[0][0]
            before = int(final)
            for b, to in edges:
                used[at + b], owner[at + b], target[at + b], skipped[at + b] = 1, state, to, before
                before += below[to]
            if at + 512 > len(used) - 256:
                used.extend(bytes(room))
                owner, target, skipped = (np.concatenate([a, np.full(room, fill, np.int32)])
                                          for a, fill in ((owner, -1), (target, 0), (skipped, 0)))
        return cls(base, np.array([final for final, _ in states], np.int32), owner, target, skipped)

    def ranks(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The rank of each word data[start:end] in the lexicon, -1 where it is not in it."""
        found = np.full(len(start), -1, np.int64)
        word, at, end = np.arange(len(start), dtype=np.int32), start.astype(np.int32), end.astype(np.int32)
        state, rank = np.full(len(start), len(self.base) - 1, np.int32), np.zeros(len(start), np.int32)
        while len(word):
            ended = at == end
            if ended.any():
                here = ended & (self.final[state] == 1)
                found[word[here]] = rank[here]
                word, at, end, state, rank = (a[~ended] for a in (word, at, end, state, rank))
            edge = self.base[state] + data[at]
            known = self.owner[edge] == state
            if not known.all():
                word, at, end, state, rank, edge = (a[known] for a in (word, at, end, state, rank, edge))
            at, state, rank = at + 1, self.target[edge], rank + self.skipped[edge]
        return found
