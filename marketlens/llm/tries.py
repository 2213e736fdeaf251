"""Phrases as a double-array trie, walked for all text positions at once."""

from __future__ import annotations

import numpy as np

TRIED_SLOTS = 256


class PhraseTrie:
    """A trie over phrases, given as one row of word keys each, padded with zeros at the end.

    A state is a slot of two arrays: the child of state s for word w is t = base[s] + w, if
    check[t] = s. Words are numbered by how many phrases hold them, so that the children of
    a state lie close together.
    """

    def __init__(self, phrases: np.ndarray, names: np.ndarray):
        filled = phrases != 0
        self.vocabulary, number, uses = np.unique(phrases[filled], return_inverse=True, return_counts=True)
        self.number = np.empty(len(uses), np.int64)
        self.number[np.argsort(-uses, kind="stable")] = np.arange(len(uses))
        words = np.full(phrases.shape, -1, np.int64)
        words[filled] = self.number[number]
        self.depth = phrases.shape[1]
        order = np.lexsort(words.T[::-1])
        self._build(words[order], names[order])

    def _build(self, words: np.ndarray, names: np.ndarray) -> None:
        """Numbers the nodes level by level, then gives each node's children free slots."""
        node, parents, steps, ends = np.zeros(len(words), np.int64), [np.array([-1])], [np.array([0])], []
        total = 1
        for depth in range(self.depth):
            step = words[:, depth]
            live = step >= 0
            fresh = live.copy()
            fresh[1:] &= (node[1:] != node[:-1]) | (step[1:] != step[:-1])
            parents.append(node[fresh])
            steps.append(step[fresh])
            node = np.where(live, total - 1 + np.cumsum(fresh), -1)
            total += int(fresh.sum())
            last = live & (words[:, depth + 1] < 0 if depth + 1 < self.depth else True)
            ends.append((node[last], names[last]))
        parent, step = np.concatenate(parents), np.concatenate(steps)
        first = self._bases(parent, step, total, len(self.vocabulary))
        slot, at = np.zeros(total, np.int64), 1
        slot[1:] = first[parent[1:]] + step[1:]
        size = int(max(first.max(), slot.max())) + len(self.vocabulary) + 2
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[slot] = first
        self.check[slot[at:]] = slot[parent[at:]]
        self.name = np.zeros(size, np.int64)
        self.accepts = np.zeros(size, bool)
        for nodes, called in ends:
            self.name[slot[nodes]], self.accepts[slot[nodes]] = called, True

    @staticmethod
    def _bases(parent: np.ndarray, step: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """Where each node's children begin. Slot 0 is the root."""
        order = np.lexsort((step, parent))[1:]
        owner, word = parent[order], step[order]
        owners, begin, count = np.unique(owner, return_index=True, return_counts=True)
        first = np.zeros(total, np.int64)
        used, end = np.zeros(1 << 20, bool), 1
        used[0] = True
        for i in np.argsort(-count, kind="stable"):
            if count[i] == 1:
                break
            wanted = word[begin[i]:begin[i] + count[i]]
            while end + vocabulary + 1 >= used.size:
                used = np.append(used, np.zeros(used.size, bool))
            low = max(1, end - vocabulary)
            free = np.append(np.flatnonzero(~used[low:end])[:TRIED_SLOTS] + low, end) - wanted[0]
            fits = ~used[free[:, None] + wanted].any(axis=1)
            first[owners[i]] = free[np.argmax(fits)]
            taken = first[owners[i]] + wanted
            used[taken] = True
            end = max(end, int(taken[-1]) + 1)
        single = count == 1
        free = np.flatnonzero(~used[:end])[:single.sum()]
        free = np.append(free, end + np.arange(single.sum() - len(free)))
        first[owners[single]] = free - word[begin[single]]
        return first

    def count(self, keys: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """How often each state is reached from the words `keys`. Phrases stay within a `piece`."""
        if not len(self.vocabulary) or not len(keys):
            return np.zeros(len(self.base), np.int64)
        near = np.minimum(np.searchsorted(self.vocabulary, keys), len(self.vocabulary) - 1)
        word = np.where(self.vocabulary[near] == keys, self.number[near], -1)
        at, state, reached = np.arange(len(keys)), np.zeros(len(keys), np.int64), []
        for depth in range(self.depth):
            on = at + depth
            inside = on < len(keys)
            at, state, on = at[inside], state[inside], on[inside]
            step = word[on]
            following = np.maximum(self.base[state] + step, 0)
            fits = (step >= 0) & (piece[on] == piece[at]) & (self.check[following] == state)
            at, state = at[fits], following[fits]
            reached.append(state)
        return np.bincount(np.concatenate(reached), minlength=len(self.base))
