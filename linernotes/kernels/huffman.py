"""A Huffman tree for a vocabulary of any size, built from a histogram of word counts."""

from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class HuffmanTree(NamedTuple):
    """A run-length encoded Huffman tree, stored as its words and inner nodes sorted by weight.

    Positions ``2k`` and ``2k + 1`` in that order are the children of inner node ``k``. Words have
    ids 0 to ``n_words - 1`` by ascending count, and inner node ``k`` has id ``n_words + k``. Nodes
    of equal weight form runs, and only each run's first id (``starts``) and position (``places``)
    are stored. Size therefore scales with the number of distinct counts, not the vocabulary size.
    """

    n_words: int
    starts: Sequence[int]
    places: Sequence[int]

    @classmethod
    def of(cls, counts: np.ndarray, words_per_count: np.ndarray) -> "HuffmanTree":
        """Build the tree from the distinct word counts and the number of words with each count."""
        leaf_queue = deque(sorted(zip(counts.tolist(), words_per_count.tolist())))
        inner_queue = deque()
        next_ids = [0, int(words_per_count.sum())]
        runs = []
        position = 0
        unpaired_weight = 0
        while leaf_queue or inner_queue:
            # As in MLlib, an inner node goes before a word of the same weight.
            is_inner = not leaf_queue or (
                bool(inner_queue) and inner_queue[0][0] <= leaf_queue[0][0]
            )
            weight, run_length = (inner_queue if is_inner else leaf_queue).popleft()
            runs.append((next_ids[is_inner], position))
            next_ids[is_inner] += run_length
            position += run_length
            if unpaired_weight:
                inner_queue.append((unpaired_weight + weight, 1))
                run_length -= 1
            if run_length >= 2:
                inner_queue.append((2 * weight, run_length // 2))
            unpaired_weight = weight * (run_length % 2)
        return cls(int(words_per_count.sum()), *zip(*sorted(runs)))

    def paths(self, word_ids: np.ndarray) -> pa.ListArray:
        """Return each word's path to the root, encoding each step as ``2 * inner_node + bit``."""
        run_starts = np.asarray(self.starts)
        run_positions = np.asarray(self.places)
        root = 2 * self.n_words - 2

        def get_positions(node_ids: np.ndarray) -> np.ndarray:
            run_idx = run_starts.searchsorted(node_ids, side="right") - 1
            return run_positions[run_idx] + node_ids - run_starts[run_idx]

        levels = [get_positions(word_ids)]
        while (levels[-1] < root).any():
            levels.append(
                get_positions(np.minimum(self.n_words + levels[-1] // 2, root))
            )
        steps = np.column_stack(levels)
        offsets = np.r_[0, (steps < root).sum(axis=1).cumsum()].astype(np.int32)
        return pa.ListArray.from_arrays(offsets, steps[steps < root])
