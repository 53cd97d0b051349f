"""Exact medians over a window that slides along a device's readings, for use inside Spark tasks.

Windows that end close together hold nearly the same readings. So a block of
them shares one ordered list of values, and only for the few readings that some
of the windows lack is it noted which windows have them. Middle values are then
found by bisection, for all windows of the block at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, pairwise
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Rows scored at a time, and rows of a batch of results.
CHUNK_ROWS = 1 << 16
RESULT_ROWS = 10_000
# Windows of a block, at least, and the most places for readings that not all of its windows have.
BLOCK_WINDOWS = 512
BLOCK_PLACES = 1 << 23


def mean_of_middle(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    return np.where(lo == hi, lo, 0.5 * lo + 0.5 * hi)


class Block:
    """Windows ``[start, end)`` over nearly the same rows; ``rows`` are the positions of these, and maybe others, in order of value."""

    def __init__(self, rows: np.ndarray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray):
        self.values, self.sizes = values, ends - starts
        in_all = (rows >= starts[-1]) & (rows < ends[0])
        in_some = ((rows >= starts[0]) & (rows < ends[-1])) ^ in_all
        self.common_before, self.partial_before = (np.append(np.int32(0), np.cumsum(rows, dtype=np.int32)) for rows in (in_all, in_some))
        places = rows[np.flatnonzero(in_some), None]
        self.held_before = np.zeros((len(places) + 1, len(starts)), np.int32)
        self.held_before[1:] = (places >= starts) & (places < ends)
        for before, upto in pairwise(self.held_before):  # much faster than a cumulative sum down the columns
            upto += before
        self.window = np.arange(len(starts))

    def count(self, upto: np.ndarray) -> np.ndarray:
        """How many of the first ``upto`` values each window holds."""
        return self.common_before[upto] + self.held_before[self.partial_before[upto], self.window]

    def value(self, rank: np.ndarray) -> np.ndarray:
        """The value of each window at a rank, from 0."""
        low, high = np.zeros_like(rank), np.full_like(rank, len(self.values) - 1)
        for _ in range(len(self.values).bit_length()):
            middle = (low + high) >> 1
            reached = self.count(middle + 1) > rank
            low, high = np.where(reached, low, middle + 1), np.where(reached, middle, high)
        return self.values[low]

    def medians(self) -> np.ndarray:
        return mean_of_middle(self.value((self.sizes - 1) // 2), self.value(self.sizes // 2))

    def deviations(self, medians: np.ndarray) -> np.ndarray:
        """The median distance of each window's values from its median.

        To either side of the median the values are already in order of distance.
        The nearer half of a window is therefore one stretch of its values, and
        each step halves the places where it may begin (``first``) or end (``last``).
        """
        half, top = (self.sizes + 1) // 2, len(self.values) - 1
        split = np.searchsorted(self.values, medians)
        first, first_most, last, last_most = np.zeros_like(split), split, split, np.full_like(split, top + 1)
        while True:
            first_open, last_open = first < first_most, last < last_most
            if not (first_open | last_open).any():
                break
            begin = (first + first_most) >> 1
            end = np.where(last_open, ((last + last_most) >> 1) + 1, last)
            too_many = self.count(end) - self.count(begin) > half
            below = medians - self.values[np.minimum(begin, top)] <= self.values[np.maximum(end, 1) - 1] - medians
            move_last = np.where(first_open & last_open, below == too_many, last_open)
            move_first = first_open & ~move_last
            first, first_most = np.where(move_first & too_many, begin + 1, first), np.where(move_first & ~too_many, begin, first_most)
            last, last_most = np.where(move_last & ~too_many, end, last), np.where(move_last & too_many, end - 1, last_most)
        # The half's farthest value is at one of its ends, and the next farther one just beyond one of them.
        before, upto = self.count(first), self.count(last)
        within = np.maximum(medians - self.value(before), self.value(upto - 1) - medians)
        below = np.where(before > 0, medians - self.value(np.maximum(before - 1, 0)), np.inf)
        above = np.where(upto < self.sizes, self.value(np.minimum(upto, self.sizes - 1)) - medians, np.inf)
        return np.where(self.sizes % 2 == 1, within, mean_of_middle(within, np.fmin(below, above)))


def medians_and_mads(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Median and median absolute deviation of ``values[start:end]`` for each window; the latter is NaN without a finite median.

    Neither starts nor ends may fall from one window to the next, and no window may be empty.
    """
    medians, mads = np.empty(len(starts)), np.full(len(starts), np.nan)
    order = np.argsort(values, kind="stable").astype(np.int32)
    starts, ends = starts.astype(np.int32), ends.astype(np.int32)
    ordered, at = values[order], 0
    while at < len(starts):
        windows = slice(at, at + max(BLOCK_WINDOWS, isqrt(ends[at] - starts[at])))
        shifted = (starts[windows] - starts[at]).astype(np.int64) + ends[windows] - ends[at]
        fitting = np.searchsorted(shifted * np.arange(1, len(shifted) + 1), BLOCK_PLACES, "right")
        windows = slice(at, at + max(1, int(fitting)))
        near, near_values = order, ordered
        if ends[windows][-1] - starts[at] < len(order) // 2:
            inside = np.flatnonzero((order >= starts[at]) & (order < ends[windows][-1]))
            near, near_values = order[inside], ordered[inside]
        block = Block(near, near_values, starts[windows], ends[windows])
        with np.errstate(invalid="ignore", over="ignore"):
            medians[windows] = found = block.medians()
            finite = np.isfinite(found)
            mads[windows] = np.where(finite, block.deviations(np.where(finite, found, 0.0)), np.nan)
        at = windows.stop
    return medians, mads


def median_and_mad(values: list[float]) -> tuple[float, float]:
    """Median and median absolute deviation of one list of values."""
    median, mad = medians_and_mads(np.array(values, float), np.array([0]), np.array([len(values)]))
    return median.item(), mad.item()


def score_windows(length: int, keys: tuple[str, ...], time: str, own: str, sensors: tuple[str, ...], added: list[str]):
    """A ``mapInArrow`` function over rows in order of ``keys`` and ``time`` that adds the statistics of each row's window.

    Rows that aren't ``own`` only fill the windows of later ones and are left
    out of the result. Of the rows before those being scored, a task holds no
    more than time and values of one window.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        past = [np.empty(0, np.int64), *(np.empty(0) for _ in sensors)]  # of the first group in ``waiting``
        waiting, rows = [], 0
        for batch in chain(batches, [None]):
            if batch is not None:
                waiting.append(batch)
                rows += len(batch)
                if rows < max(CHUNK_ROWS, len(past[0]) // 4):
                    continue
            if not rows:
                continue
            table = pa.Table.from_batches(waiting).combine_chunks()
            new = [table[name].to_numpy() for name in (time + "_micros", *sensors)]
            times, *values = (np.concatenate(pair) for pair in zip(past, new))
            begins = np.zeros(len(times), bool)
            for key in keys:
                begins[len(past[0]) + 1 :] |= pc.not_equal(table[key][1:], table[key][:-1]).to_numpy()
            group = np.cumsum(begins)
            since = times - times[np.append(0, np.flatnonzero(begins))][group]
            since += group * (since.max() + length + 1)  # so that no window reaches into another group

            # More rows of the last time may follow, so these wait.
            ready = len(times) if batch is None else np.searchsorted(since, since[-1])
            scored = np.flatnonzero(table[own].to_numpy()[: ready - len(past[0])])
            at = since[scored + len(past[0])]
            starts, ends = np.searchsorted(since, at - length, "right"), np.searchsorted(since, at, "right")
            result = table.drop_columns([*keys[1:], own, time + "_micros"]).take(scored)
            figures = [ends - starts, *(figure for v in values for figure in medians_and_mads(v, starts, ends))]
            for name, figure in zip(added, figures):
                result = result.append_column(name, pa.array(figure))
            yield from result.to_batches(max_chunksize=RESULT_ROWS)

            waiting = table[ready - len(past[0]) :].to_batches()
            rows = len(times) - ready
            kept = slice(np.searchsorted(since, since[-1] - length, "right"), ready)
            past = [column[kept].copy() for column in (times, *values)]

    return run
