"""Select the top-k matches per query using bounded heaps within each task and a merge across tasks."""

from collections import defaultdict
from heapq import heappush, heappushpop

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

MAX_SCORE = 2**63 - 1


class TopKHeaps:
    """One heap of at most ``k`` matches per query, ranked by descending score with ties broken by ascending id.

    ``floors`` holds the minimum score required to enter each heap. It increases once the heap is full.
    """

    def __init__(self, min_scores: np.ndarray, k: int):
        self.floors = min_scores.astype(np.int64)
        self._last_ids = np.full(len(min_scores), MAX_SCORE)
        self._heaps = defaultdict(list)
        self._k = k

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Add candidate matches by query index. Those below the cutoff are dropped before any heap operation."""
        min_scores = self.floors[query_indices]
        is_eligible = (scores > min_scores) | (
            (scores == min_scores) & (ids <= self._last_ids[query_indices])
        )
        query_indices, ids, scores = (
            values[is_eligible].tolist() for values in (query_indices, ids, scores)
        )
        for query_index, match_id, score in zip(query_indices, ids, scores):
            heap = self._heaps[query_index]
            (heappush if len(heap) < self._k else heappushpop)(heap, (score, -match_id))
        for query_index in set(query_indices):
            if len(heap := self._heaps[query_index]) == self._k:
                self.floors[query_index], self._last_ids[query_index] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def contents(self) -> np.ndarray:
        """Return all retained matches as an array with three rows: query indices, ids and scores."""
        matches = [
            (index, -negated_id, score)
            for index, heap in self._heaps.items()
            for score, negated_id in heap
        ]
        return np.array(matches, np.int64).reshape(-1, 3).T


def merge_top_k(
    matches: DataFrame, query_col: str, match_col: str, k: int
) -> DataFrame:
    """Return each query's top ``k`` matches by ``score`` with their ``rank``; Spark prunes to ``k`` before the shuffle."""
    rank = row_number().over(
        Window.partitionBy(query_col).orderBy(desc("score"), match_col)
    )
    return matches.select(query_col, rank.alias("rank"), match_col, "score").filter(
        col("rank") <= k
    )
