"""A BM25 inverted index for batched threshold queries using block-max WAND.

Based on Ding and Suel (2011), with blocks that cover the same item id ranges in every posting
list. Scores are normalized by each item's BM25 score against itself, so a single threshold works
for both short and long items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fleetwatt.llm import ragged

K1 = 1.2
B = 0.75
_BLOCKS_PER_STEP = 1 << 17
_ROUNDING_TOLERANCE = 1e-9


class Bm25Index:
    """Inverted index sorted by term and item, with the maximum impact per posting list and block.

    ``terms`` holds the concatenated term ids of all items and ``lengths`` each item's word count.
    ``idf`` and ``mean_length`` are collection-wide statistics, even if only a subset is indexed.
    """

    def __init__(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        items_per_block: int = 4,
    ):
        self._n_items = n_items = len(lengths)
        self._n_blocks = -(-n_items // items_per_block)
        posting_keys = terms.astype(np.int64) * n_items + ragged.lengths_to_segment_ids(
            lengths
        )
        self._postings, term_freq = np.unique(posting_keys, return_counts=True)
        term_ids, self._items = np.divmod(self._postings, n_items)
        length_norm = K1 * (1 - B + B * lengths[self._items] / mean_length)
        weights = idf[term_ids] * term_freq * (K1 + 1) / (term_freq + length_norm)
        self._impacts = weights / np.bincount(self._items, weights)[self._items]

        block_ids = self._items // items_per_block
        block_starts = np.flatnonzero(
            ragged.run_start_mask(term_ids * self._n_blocks + block_ids)
        )
        self._block_postings = np.append(block_starts, len(term_ids))
        self._block_numbers = block_ids[block_starts]
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)
        self._term_sizes = np.bincount(term_ids[block_starts], minlength=len(idf))
        self._term_blocks = ragged.lengths_to_offsets(self._term_sizes)
        self._term_maxima = np.zeros(len(idf))
        np.maximum.at(self._term_maxima, term_ids, self._impacts)

    def search(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Yield every ``(query, item, score)`` at or above ``threshold``, which must be positive.

        Query ``query_ids[i]`` contains term ``terms[i]``. Duplicate terms in a query count once.
        """
        threshold -= _ROUNDING_TOLERANCE
        pairs = ragged.distinct(query_ids.astype(np.int64) << 32 | terms)
        query_ids, terms = pairs >> 32, pairs & 0xFFFFFFFF
        is_candidate = (np.bincount(query_ids, self._term_maxima[terms]) >= threshold)[
            query_ids
        ]
        query_ids = query_ids[is_candidate]
        terms = terms[is_candidate]
        query_costs = (
            np.bincount(query_ids, self._term_sizes[terms]).astype(np.int64)
            + self._n_blocks
        )
        for start, stop in ragged.split_by_size(query_costs, _BLOCKS_PER_STEP):
            chunk = slice(*np.searchsorted(query_ids, [start, stop]))
            search_ids, blocks = self._live_blocks(
                query_ids[chunk] - start, terms[chunk], threshold
            )
            for search_id, item, score in self._wand(search_ids, blocks, threshold):
                yield start + search_id // self._n_blocks, item, score

    def _live_blocks(
        self, query_ids: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune item ranges whose block maxima sum below the threshold, without reading postings.

        A search id encodes a (query, item range) pair. Returns the remaining ids and their blocks.
        """
        block_counts = self._term_sizes[terms]
        blocks = ragged.concat_ranges(self._term_blocks[terms], block_counts)
        search_ids = np.repeat(
            query_ids * self._n_blocks, block_counts
        ) + self._block_numbers.take(blocks)
        is_candidate = (
            np.bincount(search_ids, self._block_maxima.take(blocks)) >= threshold
        )
        candidate_indices = np.flatnonzero(is_candidate.take(search_ids))
        return search_ids[candidate_indices], blocks[candidate_indices]

    def _wand(
        self, search_ids: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[tuple[int, int, float]]:
        """Run WAND vectorized across all searches, selecting one pivot per search per iteration.

        With cursors sorted by item, the pivot is the first at which the cumulative block maxima
        reach the threshold, so no earlier item can match. The pivot item is scored if all preceding
        cursors point to it. Otherwise those cursors skip ahead to it.
        """
        cursors = self._block_postings[blocks]
        while len(cursors):
            order = np.argsort(search_ids * self._n_items + self._items[cursors])
            search_ids = search_ids[order]
            blocks = blocks[order]
            cursors = cursors[order]
            items = self._items[cursors]
            maxima = self._block_maxima[blocks]
            is_start = ragged.run_start_mask(search_ids)
            starts = np.flatnonzero(is_start)
            segment_ids = np.cumsum(is_start) - 1
            prefix_sums = np.cumsum(maxima)
            meets_threshold = (
                prefix_sums - (prefix_sums - maxima)[starts][segment_ids] >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, items, self._n_items), starts
            )

            is_aligned = items[starts] == pivots
            score_mask = is_aligned[segment_ids] & (items == pivots[segment_ids])
            scores = np.bincount(
                segment_ids[score_mask], self._impacts[cursors[score_mask]], len(starts)
            )
            for hit in np.flatnonzero(is_aligned & (scores >= threshold)):
                yield int(search_ids[starts[hit]]), int(pivots[hit]), min(
                    float(scores[hit]), 1.0
                )

            steps = (pivots + is_aligned)[segment_ids] - items
            is_active = (pivots < self._n_items)[segment_ids]
            to_advance = np.flatnonzero(is_active & (steps > 0))
            targets = self._postings[cursors[to_advance]] + steps[to_advance]
            cursors[to_advance] = np.searchsorted(self._postings, targets)
            is_active &= cursors < self._block_postings[blocks + 1]
            search_ids = search_ids[is_active]
            blocks = blocks[is_active]
            cursors = cursors[is_active]
