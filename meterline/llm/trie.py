"""A double-array trie that counts its keys at many places of a text at once.

State s moves on byte b to state ``base[s] + b`` if ``check`` names s there.
All places move together, one byte at a time, each step a few numpy passes over the
places that still match some key.
"""

from __future__ import annotations

import numpy as np

ROOT = 0

#: Failed rounds of placing children after which the arrays grow.
PATIENCE = 40


class DoubleArrayTrie:
    """A trie over different keys, given in byte order as one array of bytes and the end of each key in it."""

    def __init__(self, data: np.ndarray, ends: np.ndarray):
        starts = np.append(0, ends[:-1])[: len(ends)]
        self.base = np.zeros(1024, np.int32)
        self.check = np.full(1024, -1, np.int32)
        self.check[ROOT] = ROOT
        self._low, self._used, self._draw = 1, 1, np.random.default_rng(0)
        state, going, depth = np.zeros(len(ends), np.int32), np.arange(len(ends)), 0
        while len(going := going[starts[going] + depth < ends[going]]):
            parent, byte = state[going], data[starts[going] + depth]
            # Keys are in order, so those with a common beginning are neighbours.
            new = np.append(True, (parent[1:] != parent[:-1]) | (byte[1:] != byte[:-1]))
            state[going] = self._placed(parent[new], byte[new])[np.cumsum(new) - 1]
            depth += 1
        self.size = len(ends)
        #: The number of the key that ends in a state, from 1; 0 for none.
        self.key = np.zeros(len(self.base), np.int32)
        self.key[state] = np.arange(1, len(ends) + 1)

    def _placed(self, parent: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """States for the children of a level, found by trying random bases for all their parents at once."""
        family = np.cumsum(np.append(False, parent[1:] != parent[:-1]))
        state, waiting, failed = np.empty(len(parent), np.int32), np.arange(len(parent)), 0
        self._used += len(parent)
        while len(waiting):
            if failed > PATIENCE or 2 * self._used > len(self.base):
                self._grow()
                failed = 0
            base = self._draw.integers(self._low, len(self.base) - 256, family[-1] + 1).astype(np.int32)
            wanted = base[family[waiting]] + byte[waiting]
            free = self.check[wanted] < 0
            claimed = wanted[free]
            self.check[claimed] = waiting[free]  # of several children that want a state, the last gets it
            lost = ~free
            lost[free] = self.check[claimed] != waiting[free]
            self.check[claimed] = -1
            settled = np.bincount(family[waiting], lost, family[-1] + 1)[family[waiting]] == 0
            done = waiting[settled]
            state[done] = wanted[settled]
            self.check[wanted[settled]] = parent[done]
            self.base[parent[done]] = base[family[done]]
            waiting, failed = waiting[~settled], failed + 1
        return state

    def _grow(self) -> None:
        """Double the arrays; from now on children go to the new, empty half."""
        self._low = len(self.base)
        self.base = np.append(self.base, np.zeros_like(self.base))
        self.check = np.append(self.check, np.full_like(self.check, -1))

    def step(self, state: np.ndarray, byte: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next states, and whether each exists."""
        following = self.base[state] + byte
        return following, self.check[following] == state

    def walk(self, text: bytes) -> int:
        """The state that a text leads to from the root, -1 if no key begins with it."""
        state = np.array([ROOT])
        for byte in text:
            state, exists = self.step(state, np.array([byte]))
            if not exists[0]:
                return -1
        return int(state[0])

    def count(self, data: np.ndarray, at: np.ndarray, state: np.ndarray, ends_key: np.ndarray) -> np.ndarray:
        """How often each key occurs from the places ``at`` on, where a byte marked in ``ends_key`` follows it.

        Each place starts in its ``state``. The last byte of ``data`` must be one that no key holds.
        """
        found = [np.zeros(0, np.int64)]
        while len(at):
            state, exists = self.step(state, data[at])
            state, at = state[exists], at[exists] + 1
            key = self.key[state]
            found.append(key[(key > 0) & ends_key[data[at]]] - 1)
        return np.bincount(np.concatenate(found), minlength=self.size)
