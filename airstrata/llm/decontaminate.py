"""Benchmark decontamination: telling n-gram seeds, then local alignment.

Test items are cut into short and long word n-grams, which are counted over the whole corpus.
A short n-gram is a seed if it is rare, or if it mostly occurs inside a long n-gram of its
item: then it is common because the item was copied often. Where an item has no such
n-gram its long ones are seeds, so a copy that keeps LONG_WORDS words in a row is always met,
however many copies there are. A document that holds seeds of an item is aligned with that
item (Smith-Waterman over words), letter case aside, so copies with changed, added or
dropped words score high as well, while a shared stock phrase does not.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx

SEED_WORDS, LONG_WORDS = 3, 5
#: An n-gram in more than this share of the documents (and in more than 20) is not rare.
COMMON_SHARE = 0.001
#: Alignment scores: equal words, different words, a word missing on either side.
MATCH, MISMATCH, GAP = 2.0, -1.0, -1.0
#: A document is contaminated when its alignment reaches this share of an item's best possible score.
LEAST_SCORE = 0.4
#: Test items are searched in blocks of so many; every block is compared with the whole corpus.
BLOCK_ITEMS = 100_000


class Items(NamedTuple):
    """A block of test items: their word hashes, and the sorted n-grams with the item, place and length of each."""

    ids: list[int]
    words: list[np.ndarray]
    gram: np.ndarray
    item: np.ndarray
    place: np.ndarray
    size: np.ndarray


def _hashes(piece: tx.Piece) -> tuple[tx.Words, np.ndarray]:
    """Words and their hashes; punctuation at a word's ends does not count."""
    data = piece.data
    w = tx.words(piece)
    start, end = w.start.copy(), w.end.copy()
    for _ in range(3):
        start += _PUNCTUATION[data[np.minimum(start, len(data) - 1)]] & (start < end - 1) if len(data) else 0
        end -= _PUNCTUATION[data[end - 1]] & (start < end - 1) if len(data) else 0
    return w, tx.range_hash(tx.prefix_sums(data), start, end)


_PUNCTUATION = np.zeros(256, np.int64)
_PUNCTUATION[list(b"!\"#$%&'()*+,-./:;<=>?@[]^_`{|}~")] = 1


def items_of(ids: list[int], texts: list[str]) -> Items:
    words, gram, item, place, size = [], [], [], [], []
    for piece in tx.pieces(pc.utf8_lower(pa.array(texts, pa.string()))):
        w, hashes = _hashes(piece)
        cut = np.searchsorted(w.row, np.arange(piece.rows() + 1))
        for a, b in zip(cut, cut[1:]):
            own = hashes[a:b]
            for n in (SEED_WORDS, LONG_WORDS):
                found = tx.gram_hash(own, n)
                gram.append(found)
                item.append(np.full(len(found), len(words)))
                place.append(np.arange(len(found)))
                size.append(np.full(len(found), n))
            words.append(own)
    gram = np.concatenate([np.zeros(0, np.uint64), *gram])
    item, place, size = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (item, place, size))
    order = np.argsort(gram, kind="stable")
    return Items(ids, words, gram[order], item[order], place[order], size[order])


def seeds_of(block: Items, docs: np.ndarray, limit: float) -> np.ndarray:
    """Which n-grams of the block are seeds, given the number of documents that hold each."""
    extra = LONG_WORDS - SEED_WORDS
    lengths = np.array([len(x) for x in block.words])
    ends = np.cumsum(lengths + extra)
    at = (ends - lengths)[block.item] + block.place  # with `extra` free places before each item
    long = block.size == LONG_WORDS
    around, seed = np.zeros(ends[-1] + extra), np.zeros(ends[-1] + extra, bool)
    for k in range(extra + 1):
        around[at[long] + k] = np.maximum(around[at[long] + k], docs[long])
    telling = (docs <= limit) | (docs <= 2 * around[at]) | (lengths[block.item] < LONG_WORDS)
    seed[at[~long & telling]] = True
    return np.where(long, ~np.any([seed[at + k] for k in range(extra + 1)], axis=0), telling)


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and where in the passage it ends."""
    steps = -GAP * np.arange(len(passage) + 1)
    above, best, end = np.zeros(len(passage) + 1), 0.0, 0
    for word in item:
        row = np.maximum(above + GAP, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(passage == word, MATCH, MISMATCH))
        above = np.maximum.accumulate(row + steps) - steps  # a run of gaps along the passage
        if (top := above.max()) > best:
            best, end = float(top), int(above.argmax())
    return best, end


def _seeds(hashes: np.ndarray, w: tx.Words, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the piece's n-grams that are among the sorted `grams`, and the n-grams."""
    hits, grams_hit = [], []
    for size in (SEED_WORDS, LONG_WORDS):
        found = tx.gram_hash(hashes, size)
        inside = w.row[: len(found)] == w.row[size - 1 : size - 1 + len(found)]
        where = np.minimum(np.searchsorted(grams, found), len(grams) - 1)
        hits.append(np.flatnonzero(inside & (grams[where] == found)))
        grams_hit.append(found[hits[-1]])
    return np.concatenate(hits), np.concatenate(grams_hit)


def _frequencies(shared):
    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = np.unique(shared.value.gram)
        total = np.zeros(len(grams), np.int64)
        for b in batches:
            for piece in tx.pieces(pc.utf8_lower(b.column(1))):
                w, hashes = _hashes(piece)
                hit, found = _seeds(hashes, w, grams)
                each = np.unique(w.row[hit] * len(grams) + np.searchsorted(grams, found))
                total += np.bincount(each % len(grams), minlength=len(grams))
        some = total > 0
        yield pa.RecordBatch.from_arrays([pa.array(grams[some].view(np.int64)), pa.array(total[some])], names=["gram", "docs"])

    return run


def _search(shared, seeds, least: float):
    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: Items = shared.value
        gram, item, place = (x[seeds.value] for x in (block.gram, block.item, block.place))
        for b in batches:
            out: list[tuple] = []
            for piece in tx.pieces(pc.utf8_lower(b.column(1))) if len(gram) else ():
                w, hashes = _hashes(piece)
                hit, found = _seeds(hashes, w, gram)
                first, last = np.searchsorted(gram, found), np.searchsorted(gram, found, "right")
                entry, owner = tx.spans(first, last)
                row, begin = w.row[hit[owner]], hit[owner] - place[entry]
                order = np.lexsort((begin, item[entry], row))
                row, begin, which = row[order], begin[order], item[entry][order]
                sizes = np.array([len(x) for x in block.words])[which]
                new = np.r_[True, (np.diff(row) != 0) | (np.diff(which) != 0) | (np.diff(begin) > sizes[1:])] if len(row) else np.zeros(0, bool)
                firsts = np.flatnonzero(new)
                lasts = np.r_[firsts[1:], len(row)] - 1 if len(firsts) else firsts
                bounds = np.searchsorted(w.row, np.arange(piece.rows() + 1))
                best: dict[tuple[int, int], tuple[float, int]] = {}
                for a, z in zip(firsts, lasts):
                    own, size = block.words[which[a]], int(sizes[a])
                    left = max(int(bounds[row[a]]), int(begin[a]) - size // 2)
                    right = min(int(bounds[row[a] + 1]), int(begin[z]) + 2 * size)
                    if np.isin(own, hashes[left:right]).sum() < least * size:
                        continue  # too few equal words for any alignment to reach the score
                    score, end = align(own, hashes[left:right])
                    key = (piece.first + int(row[a]), int(which[a]))
                    best[key] = max(best.get(key, (0.0, 0)), (score / (MATCH * size), left + end - int(bounds[row[a]])))
                out += [(key, *found) for key, found in best.items() if found[0] >= least]
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(pa.array([x[0][0] for x in out], pa.int64())),
                    pa.array([block.ids[x[0][1]] for x in out], pa.int64()),
                    pa.array([x[1] for x in out], pa.float64()),
                    pa.array([x[2] for x in out], pa.int64()),
                ],
                names=["doc_id", "item_id", "score", "end_word"],
            )

    return run


def contaminated(documents: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """doc_id, item_id, score (0 to 1) and end_word for every test passage found in a document.

    Items shorter than the seed length, null and empty texts match nothing. Repeated items
    are searched once each; repeated documents give repeated rows. The test set is read in
    blocks of BLOCK_ITEMS items, each small enough to be sent to every executor, and every
    block is compared with all documents.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    total = texts.count()
    known = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    found = spark.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    blocks = -(-known.count() // BLOCK_ITEMS)
    for turn in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == turn).collect()
        block = items_of([r.item_id for r in rows], [r.text for r in rows])
        if not len(block.gram):
            continue
        shared = spark.sparkContext.broadcast(block)
        counts = texts.mapInArrow(_frequencies(shared), "gram long, docs long").groupBy("gram").agg(F.sum("docs").alias("docs"))
        limit = max(20, COMMON_SHARE * total)
        common = {r.gram: r.docs for r in counts.where(F.col("docs") > limit / 2).collect()}
        docs = np.array([common.get(gram, 0) for gram in block.gram.view(np.int64).tolist()])
        seeds = spark.sparkContext.broadcast(seeds_of(block, docs, limit))
        found = found.union(texts.mapInArrow(_search(shared, seeds, least_score), found.schema))
    return found


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document and test item it holds a copy of, exact or edited, with the alignment's score."""
    return contaminated(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
