"""Long repeats between and within documents, found by ranking sampled positions.

A window is `length` consecutive items (bytes or words) of one document. Comparing every
window costs many times the corpus in shuffled rows, so ranks start at sampled positions:
each window points to the smallest hashed `seed`-item prefix inside it, and neighbouring
windows mostly point to the same one (a run). Equal windows have equal seeds at equal places.

1. Runs are sorted by the hash of their seed, then by their rank: the hash of all items that
   the run's windows cover. A run whose seed is unique cannot repeat and is dropped. A run that equals
   another run as a whole is settled.
2. Two different runs can only share a window if they also agree on half of a window's other items,
   just before the seed or just after it. One run of each kind that does so with another kind is left,
   or all of them in the first document when only earlier documents count. Its windows are ranked
   one by one, each by the pair of ranks of its two halves.

Ranks are 64-bit hashes. Every document and window is treated alike. Rows of a common
passage would meet in one task, so keys that a sample of the documents shows to be frequent
take another way to the same facts: they are counted before the shuffle and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from airstrata.llm import text as tx
from airstrata.llm.graph import release_shuffles
from airstrata.session import checkpoint_root

#: A place holds, from its lowest bit, the number of windows (8 bits), the first window, and
#: above these bits a tag of the text, which tells rows with the same doc_id apart.
TAG_SHIFT = 46
LAST = 2**63 - 1
#: Keys with more than this share of a sample's rows are frequent: at most 1 / FREQUENT_SHARE keys.
SAMPLED, FREQUENT_SHARE, LEAST_SEEN = 0.01, 0.002, 20
#: The lowest bits of a run's seed tell what stands before and after it, so many bits for each side.
SIDE_BITS = 14


class Items(NamedTuple):
    """The items of a piece: prefix sums of their hashes, and where each row's items start and end."""

    sums: np.ndarray
    bounds: np.ndarray


def byte_items(piece: tx.Piece) -> Items:
    return Items(tx.prefix_sums(piece.data), piece.bounds)


def word_items(piece: tx.Piece) -> Items:
    w = tx.words(piece)
    hashes = tx.range_hash(tx.prefix_sums(piece.data), w.start, w.end)
    return Items(tx.prefix_sums(hashes), np.searchsorted(w.row, np.arange(piece.rows() + 1)))


def runs(items: Items, length: int, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, first window, number of windows, seed with its sides and rank of each run of windows with the same seed."""
    count = len(items.sums) - length
    if count <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    grams = tx.range_hash(items.sums, slice(0, len(items.sums) - seed), slice(seed, None))
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - seed + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:count], least[width - span : width - span + count])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts, ends = items.bounds[:-1], np.maximum(items.bounds[1:] - length + 1, items.bounds[:-1])
    inside = np.zeros(count + 1, np.int32)
    full = ends > starts
    inside[starts[full]] += 1
    inside[ends[full]] -= 1
    inside = np.cumsum(inside[:-1]) > 0
    new = np.r_[True, at[1:] != at[:-1]] & inside
    new[starts[full]] = True
    first = np.flatnonzero(new)
    row = np.searchsorted(items.bounds, first, "right") - 1
    many = np.minimum(np.r_[first[1:], count], ends[row]) - first
    start, end, half = at[first], first + many + length - 1, (length - seed) // 2
    rank = tx.range_hash(items.sums, first, end)
    # A side that no window of the run covers in full can't be shared, so the rank stands for it.
    before = np.where(start - half >= first, tx.range_hash(items.sums, np.maximum(start - half, 0), start + seed), rank)
    after = np.where(start + seed + half <= end, tx.range_hash(items.sums, start, np.minimum(start + seed + half, end)), rank)
    bits, rest = np.uint64(SIDE_BITS), np.uint64(64 - SIDE_BITS)
    seeds = grams[start] >> (bits + bits) << (bits + bits) | before >> rest << bits | after >> rest
    return row, first - starts[row], many, seeds, rank


def _find_runs(cut: Callable[[tx.Piece], Items], length: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in tx.pieces(b.column(2)):
                row, first, many, start, rank = runs(cut(piece), length, seed)
                own = pa.array(row + piece.first)
                tag = b.column(1).to_numpy()[row + piece.first] << TAG_SHIFT
                hashes = [pa.array(x.view(np.int64)) for x in (start, rank)]
                yield pa.RecordBatch.from_arrays([*hashes, b.column(0).take(own), pa.array(tag | first << 8 | many)], names=["seed", "rank", "doc", "place"])

    return run


def _find_windows(cut: Callable[[tx.Piece], Items], length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in tx.pieces(b.column(2)):
                items = cut(piece)
                lists = b.column(3).slice(piece.first, piece.rows())
                places, sizes = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                row = np.repeat(np.arange(piece.rows()), sizes)
                first = (places >> 8) + items.bounds[row]
                start, owner = tx.spans(first, first + (places & 255))
                half = length // 2
                rank = tx.mix(tx.range_hash(items.sums, start, start + half) * np.uint64(3) + tx.range_hash(items.sums, start + half, start + length))
                row = row[owner]
                tag = b.column(1).to_numpy()[row + piece.first] << TAG_SHIFT
                own = pa.array(row + piece.first)
                yield pa.RecordBatch.from_arrays([pa.array(rank.view(np.int64)), b.column(0).take(own), pa.array(tag | (start - items.bounds[row]) << 8 | 1)], names=["rank", "doc", "place"])

    return run


def covered(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of `size` items lie in the windows of the given places (first window << 8 | number)."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts >> 8, 1)
    np.add.at(change, (starts >> 8) + (starts & 255) + length - 1, -1)
    return np.cumsum(change[:-1]) > 0


def frequent(sampled: DataFrame, *key: str) -> list[tuple[int, ...]]:
    """Values of the key columns that hold more than FREQUENT_SHARE of the sampled rows."""
    rows = Observation()
    counts = sampled.observe(rows, F.count("*").alias("total")).groupBy(*key).count()
    top = counts.where(F.col("count") >= LEAST_SEEN).orderBy(F.desc("count")).limit(int(1 / FREQUENT_SHARE)).collect()
    return [tuple(r[k] for k in key) for r in top if r["count"] > FREQUENT_SHARE * rows.get["total"]]


def _or_known(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """The rows, with nulls filled from `facts`, which has one row for each of a few ranks and is sent to every task."""
    names = [c for c in facts.columns if c != "rank"]
    known = F.broadcast(facts.select("rank", F.struct(*names).alias("_known")))
    return rows.join(known, "rank", "left").withColumns({c: F.coalesce(c, f"_known.{c}") for c in names}).drop("_known")


def bare_seed() -> Column:
    """The seed of a run without its sides."""
    return F.col("seed").bitwiseAND(F.lit(-1 << 2 * SIDE_BITS))


def run_facts(found: DataFrame, seeds: list[int], ranks: list[int]) -> DataFrame:
    """Runs with the lowest and highest rank among those they may share a window with, and the first and number of equal runs.

    Runs that are alone with their seed are left out. `seeds` and `ranks` are the frequent ones, `seeds` with those of all `ranks`. Runs of a
    frequent seed are dealt by their rank; those of a frequent rank stay where they are.
    """
    start, by_seed, rank = F.struct("doc", "place"), bare_seed(), F.col("rank")
    deal = F.when(by_seed.isin(seeds), rank).otherwise(by_seed) if seeds else by_seed
    near, same = Window.partitionBy("deal"), Window.partitionBy("deal", "rank")
    runs = (found.where(~rank.isin(ranks)) if ranks else found).repartition(deal).withColumn("deal", deal)
    runs = runs.withColumns({"low": F.min("rank").over(near), "high": F.max("rank").over(near)})
    runs = runs.withColumns({"first": F.min(start).over(same), "members": F.count("*").over(same)})
    repeated = (F.col("low") != F.col("high")) | (F.col("members") > 1)
    runs = runs.where(repeated | by_seed.isin(seeds) if seeds else repeated)
    side = (1 << SIDE_BITS) - 1
    runs = runs.withColumns({"before": F.shiftright("seed", SIDE_BITS).bitwiseAND(F.lit(side)), "after": F.col("seed").bitwiseAND(F.lit(side))})
    for name in ("before", "after"):
        alike = Window.partitionBy("deal", name)
        runs = runs.withColumn(name, F.min("rank").over(alike) != F.max("rank").over(alike))
    runs = runs.withColumn("high", F.when(F.col("before") | F.col("after"), F.col("high")).otherwise(F.col("low"))).drop("deal", "before", "after")
    # The broadcast tables have one row for each frequent rank and seed.
    if ranks:
        frequent_runs = found.where(rank.isin(ranks))
        facts = frequent_runs.groupBy("rank").agg(F.min(start).alias("first"), F.count("*").alias("members"))
        runs = _or_known(runs.unionByName(frequent_runs.withColumns({"low": rank, "high": rank}), allowMissingColumns=True), facts)
    if seeds:
        ends = found.where(by_seed.isin(seeds)).groupBy(by_seed.alias("_seed")).agg(F.min("rank").alias("least"), F.max("rank").alias("most"))
        runs = runs.join(F.broadcast(ends), by_seed == F.col("_seed"), "left")
        runs = runs.withColumns({"low": F.coalesce("least", "low"), "high": F.coalesce("most", "high")})
    return runs


def found_elsewhere(windows: DataFrame, common: list[int], earlier_only: bool) -> DataFrame:
    """The windows whose rank another window has; with `earlier_only`, one of a smaller doc."""
    equal = Window.partitionBy("rank")
    is_common = F.col("rank").isin(common)
    rare = windows.where(~is_common) if common else windows
    rare = rare.withColumns({"least": F.min("doc").over(equal), "members": F.count("*").over(equal)})
    if common:
        of_common = windows.where(is_common)
        facts = of_common.groupBy("rank").agg(F.min("doc").alias("least"), F.count("*").alias("members"))
        # `facts` has one row for each common rank.
        rare = _or_known(rare.unionByName(of_common, allowMissingColumns=True), facts)
    return rare.where(F.col("least") < F.col("doc") if earlier_only else F.col("members") > 1)


def with_repeats(documents: DataFrame, cut: Callable[[tx.Piece], Items], length: int, seed: int, earlier_only: bool) -> DataFrame:
    """doc_id, text and places: the windows that also start elsewhere, for every row.

    With `earlier_only`, elsewhere means in a document with a smaller doc_id; a null doc_id
    comes after all others. Otherwise any other start counts, in the same document too.
    A null text counts as empty; rows without a repeat have null places.
    """
    checkpoint_root(documents.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).bitwiseAND(F.lit(0xFFFF)).alias("tag"), text.alias("text")
    )
    fields = "rank long, doc long, place long"
    find, run_fields = _find_runs(cut, length, seed), f"seed long, {fields}"
    sampled = rows.sample(SAMPLED, 1).mapInArrow(find, run_fields).withColumn("seed", bare_seed())
    ranks = frequent(sampled, "rank", "seed")
    seeds = {*(own for own, in frequent(sampled, "seed")), *(own for _, own in ranks)}
    found = run_facts(rows.mapInArrow(find, run_fields), sorted(seeds), [rank for rank, _ in ranks])
    settled = F.col("doc") > F.col("first.doc") if earlier_only else F.col("members") > 1
    is_first = F.col("doc") == F.col("first.doc") if earlier_only else F.struct("doc", "place") == F.col("first")
    open_run = (F.col("low") != F.col("high")) & is_first
    tag, place = F.shiftright("place", TAG_SHIFT).alias("tag"), F.col("place").bitwiseAND(F.lit((1 << TAG_SHIFT) - 1)).alias("place")
    lists = found.select("doc", tag, place, settled.alias("settled"), open_run.alias("open")).where("settled or open").groupBy("doc", "tag").agg(
        F.collect_list(F.when(F.col("settled"), F.col("place"))).alias("settled"), F.collect_list(F.when(F.col("open"), F.col("place"))).alias("open")
    )
    lists = lists.checkpoint()
    del found
    release_shuffles(documents.sparkSession)
    open_runs = lists.where("size(open) > 0").select("doc", "tag", "open")
    split = _find_windows(cut, length)
    common = frequent(rows.sample(SAMPLED, 1).join(open_runs, ["doc", "tag"]).mapInArrow(split, fields), "rank")
    # Files whose last query was still being reported above go now, before the texts are shuffled.
    release_shuffles(documents.sparkSession)
    windows = found_elsewhere(rows.join(open_runs, ["doc", "tag"]).mapInArrow(split, fields), [rank for rank, in common], earlier_only)
    single = windows.select("doc", tag, place).groupBy("doc", "tag").agg(F.collect_list("place").alias("single"))
    none = F.array().cast("array<long>")
    marks = lists.select("doc", "tag", "settled").join(single, ["doc", "tag"], "left")
    marks = marks.select("doc", "tag", F.concat("settled", F.coalesce("single", none)).alias("places")).where("size(places) > 0")
    return rows.join(marks, ["doc", "tag"], "left").select(F.nullif("doc", F.lit(LAST)).alias("doc_id"), "text", "places")
