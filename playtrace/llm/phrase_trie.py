"""The levels of a trie over words, each in two arrays that NumPy can follow for many text positions at once."""

from __future__ import annotations

import numpy as np

from playtrace.llm.words import mix

ROOT = 0
#: What `follow` gives where no step leads on.
NOWHERE = -1
#: Steps that share a base, on average, and the part of the array that gets filled at most.
SHARED = 3
FILLED = 0.7


class TrieLevel:
    """The steps from the states of one level to those of the next, as a double array.

    A step leads to a place worked out from its state's base and its word, if `check` has the step there; the place is the
    next state.  Words are 64-bit keys.  As a state can have as many steps as there are words, more than any single base
    could place, its steps are dealt to small groups with a base each.
    """

    def __init__(self, states: np.ndarray | int, words: np.ndarray):
        """From distinct steps, given as state and word."""
        self.base = np.zeros(len(words) // SHARED + 1, np.uint64)
        self.check = np.zeros(1 << int(len(words) / FILLED + 8).bit_length(), np.uint64)
        steps = self._hashes(states, words)
        groups = self._groups(steps)
        order = np.argsort(groups)
        steps, groups = steps[order], groups[order]
        first = np.flatnonzero(np.diff(groups, prepend=-1))
        sizes = np.diff(first, append=len(steps))
        for size in range(sizes.max(initial=0), 0, -1):  # large groups need the room most
            todo, base = first[sizes == size], 0
            while len(todo):
                members = steps[todo[:, None] + np.arange(size)]
                places = self._places(members, np.uint64(base))
                _, met = np.unique(places, return_index=True)
                fits = self.check[places].reshape(-1) == 0
                alone = np.zeros(places.size, bool)
                alone[met] = True
                fits = (fits & alone).reshape(places.shape).all(axis=1)
                self.check[places[fits]] = members[fits]
                self.base[groups[todo[fits]]] = base
                todo, base = todo[~fits], base + 1

    @staticmethod
    def _hashes(states: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        return mix(words ^ mix(np.atleast_1d(states).astype(np.uint64) + np.uint64(1))) | np.uint64(1 << 63)  # 0 marks a free place

    def _groups(self, steps: np.ndarray) -> np.ndarray:
        return ((steps >> np.uint64(32)) % np.uint64(len(self.base))).astype(np.int64)

    def _places(self, steps: np.ndarray, base: np.ndarray) -> np.ndarray:
        # With an odd factor and a power of two places, a step gets to every place in time.
        return ((steps + base * (steps >> np.uint64(40) | np.uint64(1))) & np.uint64(len(self.check) - 1)).astype(np.int64)

    def follow(self, states: np.ndarray | int, words: np.ndarray) -> np.ndarray:
        """The next state of each pair of state and word; NOWHERE stays there."""
        steps = self._hashes(states, words)
        places = self._places(steps, self.base[self._groups(steps)])
        return np.where((self.check[places] == steps) & (np.asarray(states) != NOWHERE), places, NOWHERE)
