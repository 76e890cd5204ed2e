"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document is the set of its distinct word shingles. Its sketch has a fixed number of
coordinates: in every round each shingle is hashed into one bin, a bin keeps its smallest
value of the first round that reaches it, and the last rounds visit each bin in turn, so
no coordinate stays empty. Bands of coordinates bring similar documents together.

Documents with equal sets count as one. Within a band's bucket every member is compared
with a hub, the member that shares most buckets with others, instead of with every other
member. Two members that are alike without being like the hub differ from it in the same
shingles. So what a member has and its hub lacks is sketched in turn, and members of one
hub that agree in a coordinate of that sketch form a new bucket with a hub of its own.
This goes on until no new pair is found: pages of one template, for example, part
at once into those that share something besides the template. Where so few of a hub's members
are left that one task can hold their sets, they are all compared with each other instead. Each
pair is confirmed on the full sets, and confirmed links are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx
from airstrata.llm.graph import components, release_shuffles, with_facts
from airstrata.session import arrow_batches, checkpoint_root, new_work_dir

BANDS, BAND_ROWS = 24, 4
#: Bands that a document and its hub must share; at a similarity of 0.8, fewer are shared once in 600 times.
SHARED_BANDS = 4
#: Coordinates of the sketch of what a document has and its hub lacks, and how many must agree. Documents that are
#: alike but not like their hub agree in a fifth of them or more, so they fail to meet once in 300 times.
REST_SIZE, SHARED_RESTS = 32, 2
#: Up to so many ids are sent to every task to pick their texts (16 MB); more are joined by a shuffle.
BROADCAST_IDS = 2_000_000
#: Comparisons with one hub that share one copy of its set.
HUB_SHARE = 500
#: So many texts, or pairs with two whole sets each, are handed over and worked on at once.
COMPARED_ROWS = 1000
#: Members of one hub are all compared with each other when there are no more of them, with no more shingles in all.
FAMILY_MEMBERS, FAMILY_SHINGLES = 500, 500_000


def shingle_sets(piece: tx.Piece, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, 44-bit hash) of each row's distinct shingles, ordered by row and hash.

    Words are compared with A-Z lower-cased. A text of fewer words than `size` is one shingle.
    """
    w = tx.words(piece)
    word = tx.range_hash(tx.prefix_sums(tx.LOWER[piece.data]), w.start, w.end)
    grams = tx.gram_hash(word, size)
    inside = w.row[: len(grams)] == w.row[size - 1 : size - 1 + len(grams)]
    row, found = w.row[: len(grams)][inside], grams[inside]
    counts = np.bincount(w.row, minlength=piece.rows())
    ends = np.cumsum(counts)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        whole = np.array([tx.gram_hash(word[ends[i] - counts[i] : ends[i]], int(counts[i]))[0] for i in short], np.uint64)
        row, found = np.r_[row, short], np.r_[found, whole]
    key = np.unique((row.astype(np.uint64) << np.uint64(64 - tx.ROW_BITS)) | (found >> np.uint64(tx.ROW_BITS)))
    return (key >> np.uint64(64 - tx.ROW_BITS)).astype(np.int64), key << np.uint64(tx.ROW_BITS)


def sketches(row: np.ndarray, items: np.ndarray, rows: int, size: int) -> np.ndarray:
    """One sketch of `size` coordinates for each row; rows without items get zeros."""
    out = np.full(rows * size, np.iinfo(np.uint64).max, np.uint64)
    open_bins = np.full(rows, size)
    open_bins[np.bincount(row, minlength=rows) == 0] = 0
    for turn in range(2 * size):
        here = open_bins[row] > 0
        row, items = row[here], items[here]
        if not len(row):
            break
        value = tx.mix(items + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        place = row * size + (value % np.uint64(size)).astype(np.int64) if turn < size else row * size + turn - size
        fresh = np.full(len(out), False)
        fresh[place] = True
        fresh &= out == np.iinfo(np.uint64).max
        take = fresh[place]
        np.minimum.at(out, place[take], value[take] >> np.uint64(1))
        open_bins -= np.bincount(np.flatnonzero(fresh) // size, minlength=rows)
    return out.reshape(rows, size)


def _describe(size: int):
    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in tx.pieces(b.column(1)):
                n = piece.rows()
                row, items = shingle_sets(piece, size)
                count = np.bincount(row, minlength=n)
                total = np.zeros(n + 1, np.uint64)
                sums = np.r_[np.uint64(0), np.cumsum(tx.mix(items))]
                ends = np.cumsum(count)
                total = tx.mix(sums[ends] - sums[ends - count] + count.astype(np.uint64))
                coordinates = sketches(row, items, n, BANDS * BAND_ROWS)
                keys = np.empty((n, BANDS), np.uint64)
                for band in range(BANDS):
                    part = np.full(n, band, np.uint64)
                    for k in range(BAND_ROWS):
                        part = tx.mix(part * np.uint64(31) + coordinates[:, band * BAND_ROWS + k])
                    keys[:, band] = part
                bands = pa.ListArray.from_arrays(np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), keys.view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(piece.first, n), pa.array(count), pa.array(total.view(np.int64)), bands],
                    names=["doc_id", "n_shingles", "set_id", "bands"],
                )

    return run


def _sets(size: int):
    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in tx.pieces(b.column(1)):
                row, items = shingle_sets(piece, size)
                ends = np.cumsum(np.bincount(row, minlength=piece.rows()))
                blobs = [items[a:z].tobytes() for a, z in zip(np.r_[0, ends], ends)]
                yield pa.RecordBatch.from_arrays([b.column(0).slice(piece.first, piece.rows()), pa.array(blobs, pa.binary())], names=["node", "items"])

    return run


def _compare(percent: int):
    """Whether a node's and its hub's sets overlap enough, and keys of what the node has besides."""

    @tx.tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            alike, rests = [], []
            for x, y in zip(b.column(2), b.column(3)):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                place = np.minimum(np.searchsorted(y, x), len(y) - 1)
                found = y[place] == x
                both = int(found.sum())
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
                rests.append(x[~found])
            sizes = np.array([len(r) for r in rests], np.int64)
            keys = sketches(np.repeat(np.arange(len(rests)), sizes), np.concatenate(rests), len(rests), REST_SIZE) if len(rests) else np.zeros((0, REST_SIZE), np.uint64)
            hub = b.column(1).to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            keys = tx.mix(keys + tx.mix(hub[:, None] + np.arange(REST_SIZE, dtype=np.uint64)[None, :] * np.uint64(0x9E3779B97F4A7C15)))[sizes > 0]
            ends = np.r_[0, np.cumsum((sizes > 0) * REST_SIZE)].astype(np.int32)
            lists = pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel())
            shingles = pa.array([len(x.as_buffer()) // 8 for x in b.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(alike, pa.bool_()), shingles, lists], names=["node", "hub", "alike", "shingles", "keys"])

    return run


def _family_links(percent: int):
    """Links that join the members of one family (node, items) whose sets overlap enough, directly or over others."""

    def run(family: pa.Table) -> pa.Table:
        nodes = family.column("node").to_numpy()
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in family.column("items")]
        sizes = np.array([len(x) for x in sets])
        _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        often = times > 1
        row, item = np.repeat(np.arange(len(sets)), sizes)[often[item]], (np.cumsum(often) - 1)[item[often[item]]]
        order = np.argsort(item, kind="stable")
        row, item = row[order], item[order]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for start in range(0, int(often.sum()), 4096):
            part = slice(*np.searchsorted(item, (start, start + 4096)))
            has = np.zeros((len(sets), 4096), np.float32)
            has[row[part], item[part] - start] = 1
            both += has @ has.T
        np.fill_diagonal(both, sizes)
        alike = 100 * both.astype(np.int64) >= percent * (sizes[:, None] + sizes - both.astype(np.int64))
        label, last = np.arange(len(sets)), None
        while last is None or (label != last).any():
            label, last = np.where(alike, label, len(sets)).min(1), label
        return pa.table({"node": nodes, "hub": nodes[label]}).filter(pa.array(label != np.arange(len(sets))))

    return run


def _live(rows: DataFrame) -> DataFrame:
    """The rows (key, node, component) of buckets with more than one component, with the bucket's number of `members`."""
    sizes = rows.groupBy("key").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
    return with_facts(rows, sizes.where("low < high").select("key", "members"), "key").where("members IS NOT NULL").checkpoint()


def _families(live: DataFrame) -> tuple[DataFrame, DataFrame]:
    """family, node: members of one hub who are few enough to be all compared; and the `live` rows of the others."""
    members = live.groupBy("family", "node").agg(F.max("shingles").alias("shingles"))
    sizes = members.groupBy("family").agg(F.count("*").alias("members"), F.sum("shingles").alias("total"))
    small = sizes.where((F.col("members") <= FAMILY_MEMBERS) & (F.col("total") <= FAMILY_SHINGLES)).select("family", F.col("members").alias("relatives"), "members")
    dealt = with_facts(live.withColumnRenamed("members", "met"), small, "family").checkpoint()
    return dealt.where("relatives IS NOT NULL").select("family", "node").distinct().checkpoint(), dealt.where("relatives IS NULL").select("key", "node", "component", F.col("met").alias("members"))


def _meetings(live: DataFrame, shared: int) -> DataFrame:
    """node, hub: members of `live` buckets with the buckets' hubs, where `shared` or more agree.

    A bucket's hub is the member with most others in its buckets.
    """
    weights = live.groupBy("node").agg(F.sum("members").alias("weight"))
    hubs = live.join(weights, "node").groupBy("key").agg(F.count("*").alias("members"), F.max(F.struct("weight", "node", "component")).alias("hub"))
    hubs = hubs.select("key", "members", F.col("hub.node").alias("hub"), F.col("hub.component").alias("hub_component"))
    met = with_facts(live.drop("members"), hubs, "key").where("component != hub_component")
    return met.groupBy("node", "hub").agg(F.count("*").alias("n")).where(F.col("n") >= shared).select("node", "hub")


def _compared(texts: DataFrame, pairs: DataFrame, families: DataFrame | None, size: int, percent: int) -> DataFrame:
    """node, hub, alike, shingles and keys for pairs of documents, by their full sets; for families, links alone."""
    wanted = pairs.select(F.explode(F.array("node", "hub")).alias("node"))
    wanted = (wanted.union(families.select("node")) if families else wanted).distinct().checkpoint()
    few = F.broadcast(wanted) if wanted.count() <= BROADCAST_IDS else wanted
    sets = texts.join(few, F.col("doc_id") == F.col("node"), "left_semi").mapInArrow(_sets(size), "node long, items binary")
    sets = sets.groupBy("node").agg(F.max("items").alias("items")).checkpoint()
    # A hub's set is copied once for so many members, so the members of a large group go to many tasks.
    hubs = pairs.groupBy("hub").agg(F.count("*").alias("members")).withColumn("copies", F.ceil(F.col("members") / HUB_SHARE))
    dealt = with_facts(pairs, hubs, "hub").withColumn("copy", F.pmod(F.xxhash64("node"), F.col("copies")))
    copied = hubs.join(sets.select(F.col("node").alias("hub"), F.col("items").alias("y")), "hub").select("hub", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)).alias("copy"), "y")
    both = dealt.join(sets.select("node", F.col("items").alias("x")), "node").join(copied, ["hub", "copy"])
    compared = both.select("node", "hub", "x", "y").mapInArrow(_compare(percent), "node long, hub long, alike boolean, shingles long, keys array<long>")
    if not families:
        return compared
    links = families.join(sets, "node").groupBy("family").applyInArrow(_family_links(percent), "node long, hub long")
    return compared.unionByName(links.withColumn("alike", F.lit(True)), allowMissingColumns=True)


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of `documents` (doc_id, text).

    Two documents are linked when their sets share at least `percent` per cent of their
    union; component_id is the smallest doc_id reachable over links and `kept` marks it.
    Null, empty and blank texts have no shingles and are linked with nothing. Rows with
    a null doc_id are never linked and always kept. Rows that repeat a doc_id share its component.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with arrow_batches(spark, COMPARED_ROWS):
        described = texts.mapInArrow(_describe(shingle_words), "doc_id long, n_shingles long, set_id long, bands array<long>").checkpoint()
    full = described.where("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_id").agg(F.min("doc_id").alias("node"), F.count("*").alias("members"))
    nodes = full.join(classes.select("node"), F.col("doc_id") == F.col("node"), "left_semi").groupBy(F.col("doc_id").alias("node")).agg(
        F.max("n_shingles").alias("n_shingles"), F.max_by("bands", "n_shingles").alias("bands")
    )
    same = with_facts(full.select("doc_id", "set_id"), classes.where("members > 1"), "set_id").where("doc_id != node").select(F.col("node").alias("a"), F.col("doc_id").alias("b")).checkpoint()
    rows = nodes.select("node", F.col("node").alias("component"), F.explode("bands").alias("key"))
    # Rounds hand over written tables: read anew, they bring along neither old plans nor what Spark inferred from them.
    folder = new_work_dir(spark, "near-duplicates")
    shared, turn, families = SHARED_BANDS, 0, None
    while True:
        live = _live(rows)
        if turn:
            families, live = _families(live)
        pairs = _meetings(live, shared)
        if turn:
            pairs = pairs.join(spark.read.parquet(f"{folder}/compared").select("node", "hub"), ["node", "hub"], "left_anti")
        pairs = pairs.checkpoint()
        if turn and not pairs.take(1) and not families.take(1):
            break
        with arrow_batches(spark, COMPARED_ROWS):
            _compared(texts, pairs, families, shingle_words, percent).write.parquet(f"{folder}/compared/turn={turn}")
        release_shuffles(spark)
        compared = spark.read.parquet(f"{folder}/compared")
        latest = compared.where(F.col("turn") == turn)
        if not turn or latest.where("alike").take(1):
            links = same.union(compared.where("alike").select(F.col("node").alias("a"), F.col("hub").alias("b")))
            components(links).write.parquet(f"{folder}/components/{turn}")
            found = spark.read.parquet(f"{folder}/components/{turn}")
        rows = latest.select("node", F.col("hub").alias("family"), "shingles", F.explode("keys").alias("key")).join(found, "node", "left")
        rows = rows.select("key", "node", F.coalesce("component", "node").alias("component"), "family", "shingles")
        shared, turn = SHARED_RESTS, turn + 1
    return (
        described.select("doc_id", "n_shingles")
        .join(found, F.col("doc_id") == F.col("node"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose three-word shingles overlap by 85 per cent or more, with their components."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=3, percent=85)
