"""Byte-pair merging of many words at once with numpy."""

from __future__ import annotations

from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np

NEVER = np.iinfo(np.int32).max
LONG_WORD = 200  # symbols; longer words are merged one by one
NONE = 0xFFFF  # fills up shorter rows; no symbol has this id


def joined(values: np.ndarray, first: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of `values` that begin at `first`, in the given order."""
    first, sizes = first[order], sizes[order]
    ends = np.cumsum(sizes)
    return values[np.repeat(first - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]


class Merges:
    """Which two neighbouring symbols (ids below 65535) become which one, and in
    what order: the pair of lowest rank first, the leftmost of equal ones."""

    def __init__(self, left, right, merged, rank):
        keys = (np.asarray(left, np.uint32) << np.uint32(16)) | np.asarray(right, np.uint32)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.merged = np.asarray(merged, np.uint32)[order]
        self.rank = np.asarray(rank, np.int32)[order]

    def _find(self, left, right):
        """Place in the table and rank of each pair."""
        keys = (left << np.uint32(16)) | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, np.where(self.keys[at] == keys, self.rank[at], NEVER)

    def apply(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' symbols after all merges, and how many each word has left.
        `symbols` has the words in a row, `sizes` their lengths. Words of equal
        length advance together, one merge each a step, but long ones alone: their
        steps would each copy the whole word."""
        first = np.cumsum(sizes) - sizes
        left, parts, order = np.zeros(len(sizes), np.int64), [], []
        for word in np.flatnonzero(sizes > LONG_WORD):
            parts.append(self._alone(symbols[first[word] : first[word] + sizes[word]].tolist()))
            left[word] = len(parts[-1])
            order.append([word])
        for size in np.unique(sizes[(sizes > 0) & (sizes <= LONG_WORD)]):
            which = np.flatnonzero(sizes == size)
            rows = self._advance(symbols[first[which][:, None] + np.arange(size)])
            kept = rows != NONE
            left[which] = kept.sum(1)
            parts.append(rows[kept])
            order.append(which)
        if not parts:
            return symbols[:0], left
        order = np.concatenate(order)
        return joined(np.concatenate(parts), np.cumsum(left[order]) - left[order], left[order], np.argsort(order)), left

    @cached_property
    def _by_pair(self) -> dict[int, tuple[int, int]]:
        return dict(zip(self.keys.tolist(), zip(self.rank.tolist(), self.merged.tolist(), strict=True), strict=True))

    def _alone(self, word: list[int]) -> np.ndarray:
        """One word's symbols after all merges, in time that hardly grows faster
        than the word: a heap holds the pairs by rank and place."""
        pairs, end = self._by_pair, len(word)
        before, behind = list(range(-1, end - 1)), list(range(1, end + 1))

        def pair(i: int, j: int):
            key = word[i] << 16 | word[j]
            return (pairs[key][0], i, key) if key in pairs else None

        heap = [x for i in range(end - 1) if (x := pair(i, i + 1))]
        heapify(heap)
        while heap:
            _, i, key = heappop(heap)
            j = behind[i]
            if word[i] < 0 or j == end or word[i] << 16 | word[j] != key:
                continue  # merged since
            word[i], word[j], behind[i] = pairs[key][1], -1, behind[j]
            if behind[i] < end:
                before[behind[i]] = i
                if x := pair(i, behind[i]):
                    heappush(heap, x)
            if before[i] >= 0 and (x := pair(before[i], i)):
                heappush(heap, x)
        return np.array([x for x in word if x >= 0], np.uint32)

    def _advance(self, symbols: np.ndarray) -> np.ndarray:
        n, length = symbols.shape
        done = np.full((n, length), NONE, np.uint32)
        who, rows = np.arange(n), symbols.copy()
        if length > 1:
            at, rank = self._find(rows[:, :-1], rows[:, 1:])
        while length > 1:
            best = rank.argmin(1)
            here = np.arange(len(who))
            going = rank[here, best] < NEVER
            if not going.all():
                done[who[~going], : rows.shape[1]] = rows[~going]
                who, rows, at, rank, best = who[going], rows[going], at[going], rank[going], best[going]
                here = here[: len(who)]
            if not len(who):
                break
            rows[here, best] = self.merged[at[here, best]]
            width = rows.shape[1]
            if width == 2:
                done[who, 0] = rows[:, 0]
                who = who[:0]
                break
            columns = np.arange(width - 1)
            rows = np.take_along_axis(rows, columns + (columns > best[:, None]), 1)
            pairs = columns[:-1] + (columns[:-1] >= best[:, None])
            at, rank = np.take_along_axis(at, pairs, 1), np.take_along_axis(rank, pairs, 1)
            for shift in (-1, 0):  # the pairs that the merged symbol now belongs to
                place = best + shift
                near = np.flatnonzero((place >= 0) & (place < width - 2))
                place = place[near]
                found, order = self._find(rows[near, place], rows[near, place + 1])
                at[near, place], rank[near, place] = found, order
        return done if length > 1 else rows
