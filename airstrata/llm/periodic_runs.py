"""Periodic runs of words: stretches that repeat one passage at least four times over.

Runs are found by internal pattern matching. Blocks of 2, 4, 8, ... words stand side by side,
and every run holds one that is as long as its period and occurs again one period further on
or back. So each block asks for its nearest occurrences within its own length: the block's
range of the suffix array holds all its places, and a wavelet tree over that array finds
the range's next value above or below the block's place. The distance is a candidate period,
which is then extended to both sides as far as words repeat.

All texts of a piece are searched at once with numpy. Only words that can lie in a run
enter the search: each of them, and the pair it forms with a neighbour, is frequent in its text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airstrata.llm import text as tx

#: A run is at least so long, and holds its period at least so many times.
LEAST_WORDS, LEAST_TIMES = 6, 4


class WaveletTree:
    """Counts and finds values in ranges of an array of whole numbers from 0, bit by bit from the highest."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in reversed(range(max(1, int(values.max(initial=0)).bit_length()))):
            ones = (values >> bit) & 1 == 1
            packed = np.packbits(np.r_[ones, np.zeros(64 - len(ones) % 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)]
            self.levels.append((bit, packed, before, int(len(ones) - ones.sum())))
            values = np.r_[values[~ones], values[ones]]

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        inside = packed[at >> 6] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
        return before[at >> 6] + np.bitwise_count(inside)

    def count_below(self, low: np.ndarray, high: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many of values[low:high] are smaller than `limit`, for many ranges at once."""
        found = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            ones_low, ones_high = self._ones(packed, before, low), self._ones(packed, before, high)
            one = (limit >> bit) & 1 == 1
            found += np.where(one, high - low - (ones_high - ones_low), 0)
            low, high = np.where(one, zeros + ones_low, low - ones_low), np.where(one, zeros + ones_high, high - ones_high)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The value at `rank` (from 0) among the sorted values[low:high], for many ranges at once."""
        found = np.zeros(len(low), np.int64)
        for bit, packed, before, zeros in self.levels:
            ones_low, ones_high = self._ones(packed, before, low), self._ones(packed, before, high)
            n_zeros = high - low - (ones_high - ones_low)
            one = rank >= n_zeros
            found |= one.astype(np.int64) << bit
            rank = np.where(one, rank - n_zeros, rank)
            low, high = np.where(one, zeros + ones_low, low - ones_low), np.where(one, zeros + ones_high, high - ones_high)
        return found


def _repeated_blocks(items: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]]:
    """The suffix array of `items`, and the blocks of 2, 4, ... items that occur more than once.

    Each entry of the list holds a block size, the blocks' places, and their ranges of the suffix array.
    Suffixes are sorted by their first 1, 2, 4, ... items until no two are equal.
    """
    n = len(items)
    rank = np.unique(items, return_inverse=True)[1].astype(np.int64)
    size, found = 1, []
    while True:
        second = np.full(n, 0, np.int64)
        second[: n - size] = rank[size:] + 1
        key = rank * (n + 1) + second
        order = np.argsort(key, kind="stable")
        fresh = np.r_[True, key[order[1:]] != key[order[:-1]]]
        starts = np.flatnonzero(fresh)
        group = np.cumsum(fresh) - 1
        size *= 2
        low, high = np.empty(n, np.int64), np.empty(n, np.int64)
        low[order], high[order] = starts[group], np.r_[starts[1:], n][group]
        place = np.arange(0, n, size)
        place = place[high[place] - low[place] > 1]
        if len(place):
            found.append((size, place, low[place], high[place]))
        if len(starts) == n or size >= n:
            return order, found
        rank = low


def _same_length(sums: np.ndarray, a: np.ndarray, b: np.ndarray, forward: bool) -> np.ndarray:
    """How far the items from a on (or before a, backward) equal those from b on; a < b."""
    n = len(sums) - 1
    done = np.zeros(len(a), np.int64)
    room = n - b if forward else a
    for step in 1 << np.arange(n.bit_length())[::-1]:
        fits = np.flatnonzero(done + step <= room)
        x, y = (a[fits] + done[fits], b[fits] + done[fits]) if forward else (a[fits] - done[fits] - step, b[fits] - done[fits] - step)
        same = tx.range_hash(sums, x, x + step) == tx.range_hash(sums, y, y + step)
        done[fits[same]] += step
    return done


def find_runs(items: np.ndarray) -> np.ndarray:
    """start, length and period of every run of `items` (64-bit hashes), ordered by start and period."""
    none = np.zeros((0, 3), np.int64)
    if len(items) < LEAST_WORDS:
        return none
    order, blocks = _repeated_blocks(items)
    if not blocks:
        return none
    tree = WaveletTree(order)
    firsts, periods = [], []
    for size, place, low, high in blocks:
        before = tree.count_below(low, high, place)
        for there, rank in ((before + 1 < high - low, before + 1), (before > 0, before - 1)):
            at = np.flatnonzero(there)
            other = tree.smallest(low[at], high[at], rank[at])
            distance = np.abs(other - place[at])
            near = distance <= size
            firsts.append(np.minimum(other, place[at])[near])
            periods.append(distance[near])
    first, period = np.concatenate(firsts), np.concatenate(periods)
    sums = tx.prefix_sums(items)
    left = _same_length(sums, first, first + period, forward=False)
    right = _same_length(sums, first, first + period, forward=True)
    runs = np.stack([first - left, left + right + period, period], 1)
    runs = np.unique(runs[(runs[:, 1] >= LEAST_WORDS) & (runs[:, 1] >= LEAST_TIMES * period)], axis=0)
    # A multiple of a period gives the same run again; the smallest period comes first.
    if not len(runs):
        return none
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _frequent(keys: np.ndarray, times: int) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return (counts >= times)[inverse]


def piece_runs(words: tx.Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, start, length, period) of all runs of a piece's texts, and whether each word stays.

    A word goes if a run holds it after the run's first period.
    """
    n = len(hashes)
    stays = np.ones(n, bool)
    first_word = np.searchsorted(words.row, words.row)
    own = tx.mix(hashes + words.row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    able = _frequent(own, LEAST_TIMES) if n else stays
    # Pairs of neighbours that can lie in a run; chains of them are searched.
    pair = np.flatnonzero(able[:-1] & able[1:] & (words.row[:-1] == words.row[1:])) if n > 1 else np.zeros(0, np.int64)
    pair = pair[_frequent(tx.mix(own[pair]) + own[pair + 1], LEAST_TIMES - 1)] if len(pair) else pair
    if not len(pair):
        return np.zeros((0, 4), np.int64), stays
    ends = np.flatnonzero(np.r_[np.diff(pair) > 1, True])
    begins = np.r_[0, ends[:-1] + 1]
    start, stop = pair[begins], pair[ends] + 2
    long = stop - start >= LEAST_WORDS
    start, stop = start[long], stop[long]
    if not len(start):
        return np.zeros((0, 4), np.int64), stays
    # One sequence of all chains, each followed by a mark that occurs nowhere else.
    place, chain = tx.spans(start, stop + 1)
    items = own[np.minimum(place, n - 1)]
    marks = place == stop[chain]
    items[marks] = tx.mix(np.arange(1, len(start) + 1, dtype=np.uint64) << np.uint64(40))
    found = find_runs(items)
    at = place[found[:, 0]]
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, at + found[:, 2], 1)
    np.add.at(change, at + found[:, 1], -1)
    stays = np.cumsum(change[:-1]) == 0
    return np.column_stack([words.row[at], at - first_word[at], found[:, 1:]]), stays


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for piece in tx.pieces(b.column(1)):
            words = tx.words(piece)
            hashes = tx.range_hash(tx.prefix_sums(piece.data), words.start, words.end)
            runs, stays = piece_runs(words, hashes)
            bounds = np.searchsorted(runs[:, 0], np.arange(piece.rows() + 1)).astype(np.int32)
            fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).slice(piece.first, piece.rows()),
                    pa.array(np.bincount(words.row, minlength=piece.rows())),
                    pa.ListArray.from_arrays(bounds, fields),
                    tx.joined_words(piece, words, stays),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """doc_id, n_words, runs and collapsed for every row of `documents` (doc_id, text).

    A run is a stretch of at least six words whose smallest period fits into it four times or
    more, and which no neighbouring word continues. `runs` lists start (word number from 0),
    length and period, ordered by start, then period. `collapsed` is the text with each run cut to
    its first period, words joined by one space. Null, empty and blank texts have no words, no
    runs and an empty `collapsed`. Every row is judged by itself, so repeated rows and null ids
    get results of their own; other columns are ignored; an empty table gives an empty one.
    """
    schema = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search, schema)


def _more_often(a: Column, b: Column) -> Column:
    """Order of runs by length over period, highest first, compared exactly; ties by start, then period."""
    x, y = a["length"] * b["period"], b["length"] * a["period"]
    before = (x > y) | ((x == y) & ((a["start"] < b["start"]) | ((a["start"] == b["start"]) & (a["period"] < b["period"]))))
    return F.when(before, -1).when((x == y) & (a["start"] == b["start"]) & (a["period"] == b["period"]), 0).otherwise(1)


def run_report(documents: DataFrame) -> DataFrame:
    """One row a document: its number of runs, the one that repeats most often, and digests.

    runs_sha256 is the SHA-256 of all runs, a line `start,length,period` each; collapsed_sha256
    that of the collapsed text. exponent_milli is how often the run holds its period, in thousandths.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    top = F.get(F.array_sort("runs", _more_often), F.lit(0))
    rows = periodic_runs(documents).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        top.alias("top"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("1000 * top.length div top.period").alias("exponent_milli")
    return rows.select("doc_id", "n_runs", "top.start", "top.length", "top.period", exponent, "runs_sha256", "collapsed_sha256")
