"""An inverted index for batched threshold queries using block-max WAND (Ding and Suel, 2011).

Blocks are aligned on item ids, as in Dimopoulos et al. (2013). A query scans only the *live* blocks, where
the sum of its terms' block maxima reaches the threshold, and WAND's cursors skip from pivot to pivot
within them. Each step is vectorized across all queries in a batch.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from weirline.llm.arrays import concat_ranges

BLOCK_ITEMS = 4

_CELLS_PER_STEP = 1 << 18
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex(NamedTuple):
    """An inverted index with postings sorted by ``keys`` (``term * span + item``) and term hashes in ``terms``.

    The postings of one term in one block form a *run*; the runs of term t are ``run_bounds[t]:run_bounds[t + 1]``.
    """

    terms: np.ndarray
    span: int
    keys: np.ndarray
    weights: np.ndarray
    run_bounds: np.ndarray
    run_firsts: np.ndarray
    run_blocks: np.ndarray
    run_maxima: np.ndarray

    @classmethod
    def build(
        cls, item_ids: np.ndarray, hashes: np.ndarray, weights: np.ndarray
    ) -> "BlockMaxIndex":
        """Build an index from one or more postings, each with an item id, a term hash and a positive weight."""
        terms, term_ids = np.unique(hashes, return_inverse=True)
        span = (int(item_ids.max()) // BLOCK_ITEMS + 1) * BLOCK_ITEMS
        keys = term_ids * span + item_ids
        order = np.argsort(keys)
        keys, weights = keys[order], weights[order]
        run_starts = np.flatnonzero(np.diff(keys // BLOCK_ITEMS, prepend=-1))
        run_bounds = np.searchsorted(keys[run_starts], np.arange(len(terms) + 1) * span)
        blocks = keys[run_starts] % span // BLOCK_ITEMS
        maxima = np.maximum.reduceat(weights, run_starts)
        # Append a sentinel posting so that every cursor can advance past the end of its run.
        keys = np.append(keys, len(terms) * span)
        weights = np.append(weights, 0)
        return cls(terms, span, keys, weights, run_bounds, run_starts, blocks, maxima)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each ``(query, item, score)`` that reaches the threshold, summing weights over distinct query terms."""
        queries, terms = np.divmod(
            np.sort(queries * len(self.terms) + terms), len(self.terms)
        )
        is_first_occurrence = (
            np.diff(queries, prepend=-1) | np.diff(terms, prepend=-1)
        ) != 0
        queries, terms = queries[is_first_occurrence], terms[is_first_occurrence]
        query_starts = np.flatnonzero(np.diff(queries, prepend=-1))
        cumulative_cells = np.cumsum(np.diff(self.run_bounds)[terms])[
            query_starts
        ] + queries[query_starts] * (self.span // BLOCK_ITEMS)
        step_starts = query_starts[
            np.flatnonzero(np.diff(cumulative_cells // _CELLS_PER_STEP, prepend=-1))
        ]
        for start, end in pairwise([*step_starts, len(terms)]):
            hits = self._search_step(
                queries[start:end] - queries[start],
                terms[start:end],
                threshold - _ROUNDING_TOLERANCE,
            )
            yield from (
                (query + queries[start], item, score) for query, item, score in hits
            )

    def _search_step(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple]:
        n_blocks = self.span // BLOCK_ITEMS
        n_runs = self.run_bounds[terms + 1] - self.run_bounds[terms]
        runs = concat_ranges(self.run_bounds[terms], n_runs)
        cells = np.repeat(queries * n_blocks, n_runs) + self.run_blocks[runs]
        is_live = np.bincount(cells, self.run_maxima[runs]) >= threshold
        live_queries, live_blocks = np.divmod(np.flatnonzero(is_live), n_blocks)

        # Open one cursor per term for each live (query, block) pair.
        live_indices = np.flatnonzero(is_live[cells])
        pair_ids = (np.cumsum(is_live) - 1)[cells[live_indices]]
        runs = runs[live_indices]
        cursors = self.run_firsts[runs]
        upper_bounds = self.run_maxima[runs]
        base_keys = self.keys[cursors] // BLOCK_ITEMS * BLOCK_ITEMS
        while len(cursors):
            flat_indices = pair_ids * BLOCK_ITEMS + self.keys[cursors] - base_keys
            cumulative_bounds = (
                np.bincount(flat_indices, upper_bounds, len(live_blocks) * BLOCK_ITEMS)
                .reshape(-1, BLOCK_ITEMS)
                .cumsum(axis=1)
            )
            pivots = (cumulative_bounds < threshold).sum(axis=1)
            active = np.flatnonzero(pivots[pair_ids] < BLOCK_ITEMS)
            pair_ids = pair_ids[active]
            upper_bounds = upper_bounds[active]
            base_keys = base_keys[active]

            pivot_keys = base_keys + pivots[pair_ids]
            cursors = np.searchsorted(self.keys, pivot_keys)
            on_pivot = self.keys[cursors] == pivot_keys
            scores = np.bincount(pair_ids, self.weights[cursors] * on_pivot)
            hits = np.flatnonzero(scores >= threshold)
            yield from zip(
                live_queries[hits],
                live_blocks[hits] * BLOCK_ITEMS + pivots[hits],
                scores[hits],
            )

            cursors += on_pivot
            active = np.flatnonzero(self.keys[cursors] < base_keys + BLOCK_ITEMS)
            pair_ids = pair_ids[active]
            upper_bounds = upper_bounds[active]
            base_keys = base_keys[active]
            cursors = cursors[active]
