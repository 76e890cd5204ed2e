"""The tree of shared beginnings of conversations.

Conversations that start with the same turns share these turns' nodes, so a trainer can encode
each node once. Spark's ROLLUP aggregates all prefixes together: the turns of a conversation
stand in columns, eight to a row, and `GROUP BY before, ROLLUP (t1, ..., t8)` makes one group of
every prefix. A longer conversation goes on in further rows, keyed by the path that led there;
all rows are aggregated at once, however long the conversations are.

A node belongs to its smallest conversation, and each conversation's own nodes are the rest of
its path from one depth on. So sums over a node's subtree are sums over its conversations, which
a second ROLLUP takes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airstrata.session import checkpoint_root

#: Turns side by side in one row.
WIDTH = 8
TURNS = [f"t{k}" for k in range(1, WIDTH + 1)]
#: A path of turns is known by two independent 64-bit hashes.
PATH = ["path1", "path2"]
#: The ids of conversations that end at one node are joined in blocks of so many numbers.
ID_BLOCK = 4096


def _step(position: Column, turn_id: Column) -> list[Column]:
    """What a turn at a position adds (by exclusive or) to the two hashes of its path."""
    return [F.xxhash64(F.lit(seed), position.cast("long"), turn_id) for seed in (1, 2)]


def _numbered(turns: DataFrame) -> DataFrame:
    """conv_id, position (from 1), turn_id, chars, before (chars of earlier turns), path1, path2, last."""
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select(
        "conv_id",
        F.row_number().over(order).alias("position"),
        F.lead("conv_id").over(order).isNull().alias("last"),
        F.xxhash64(F.char_length("role"), "role", "text").alias("turn_id"),
        F.char_length("text").cast("long").alias("chars"),
        F.sum(F.char_length("text").cast("long")).over(so_far).alias("total"),
    )
    by_position = Window.partitionBy("conv_id").orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = _step(F.col("position"), F.col("turn_id"))
    return rows.select(
        "conv_id", "position", "last", "turn_id", "chars", (F.col("total") - F.col("chars")).alias("before"),
        *[F.bit_xor(step).over(by_position).alias(name) for name, step in zip(PATH, steps)],
    )


def _blocks(numbered: DataFrame, without_turns: DataFrame) -> DataFrame:
    """One row for every eight turns: conv_id, block, the path before them, t1 to t8 (null past the end)."""
    slot = (F.col("position") - 1) % WIDTH
    first = [F.max(F.when(slot == 0, F.col(name).bitwiseXOR(step))).alias(name) for name, step in zip(PATH, _step(F.col("position"), F.col("turn_id")))]
    rows = numbered.groupBy("conv_id", F.floor((F.col("position") - 1) / WIDTH).alias("block")).agg(
        *first, *[F.max(F.when(slot == k, F.col("turn_id"))).alias(name) for k, name in enumerate(TURNS)]
    )
    nothing = [F.lit(0).cast("long").alias(c) for c in ("block", *PATH)] + [F.lit(None).cast("long").alias(c) for c in TURNS]
    return rows.unionByName(without_turns.select("conv_id", *nothing))


def _prefixes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """depth, path1, path2, up1, up2 (the parent's path) and the aggregates for every distinct prefix."""
    groups = blocks.sparkSession.sql(
        f"""SELECT block, {", ".join(PATH + TURNS)}, {WIDTH} - bit_count(grouping_id()) AS level, {aggregates}
            FROM {{blocks}} GROUP BY block, {", ".join(PATH)}, ROLLUP ({", ".join(TURNS)})""",
        blocks=blocks,
    )
    level = F.col("level")
    # A block's empty prefix is the last node of the block before; a group of null turns lies past the end.
    ends_here = F.coalesce(*[F.when(level == k, F.col(name).isNotNull()) for k, name in enumerate(TURNS, 1)], F.col("block") == 0)
    path, up = list(map(F.col, PATH)), list(map(F.col, PATH))
    for k, name in enumerate(TURNS, 1):
        for i, step in enumerate(_step(F.col("block") * WIDTH + k, F.col(name))):
            path[i] = path[i].bitwiseXOR(F.when(level >= k, step).otherwise(F.lit(0)))
            up[i] = up[i].bitwiseXOR(F.when(level > k, step).otherwise(F.lit(0)))
    kept = [c for c in groups.columns if c not in ("block", "level", *PATH, *TURNS)]
    return groups.where(ends_here).select(
        (F.col("block") * WIDTH + level).cast("long").alias("depth"), *[c.alias(n) for c, n in zip(path, PATH)], *[c.alias(n) for c, n in zip(up, ("up1", "up2"))], *kept
    )


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree's nodes, and the node at which each conversation ends.

    `turns` has conv_id, turn, role and text, one row a turn; other columns are ignored.
    `conversations` (conv_id) may name conversations without turns. Turns are ordered by turn,
    null first, then role and text; equal rows are turns of their own. A null role or text
    is an empty one. Rows with a null conv_id belong to no conversation and are left out.
    Without any conversation both results are empty.

    nodes: path1 and path2 (the node's key), conv_id (its smallest conversation), depth, parent_conv_id (null
    for the root), n_convs, n_children, n_leaves (childless nodes in the subtree) and saved_chars
    (characters that the subtree's shared nodes spare). ends: conv_id, path1, path2.
    """
    checkpoint_root(turns.sparkSession)
    numbered = _numbered(turns).checkpoint()
    ends = numbered.where("last").select("conv_id", *PATH, (F.col("before") + F.col("chars")).alias("total"))
    named = numbered.sparkSession.createDataFrame([], "conv_id long") if conversations is None else conversations
    without_turns = named.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(ends, "conv_id", "left_anti")
    ends = ends.unionByName(without_turns.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*PATH, "total")]))
    blocks = _blocks(numbered, without_turns)

    found = _prefixes(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs").checkpoint()
    parents = found.select(F.col("path1").alias("up1"), F.col("path2").alias("up2"), F.col("conv_id").alias("parent_conv_id"))
    children = found.where("depth > 0").groupBy(F.col("up1").alias("path1"), F.col("up2").alias("path2")).agg(F.count("*").alias("n_children"))
    below = found.where("depth > 0").join(parents, ["up1", "up2"]).unionByName(found.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    nodes = (
        below.join(children, PATH, "left")
        .join(numbered.select("conv_id", F.col("position").cast("long").alias("depth"), "before"), ["conv_id", "depth"], "left")
        .select("conv_id", "depth", *PATH, "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), F.coalesce("before", F.lit(0)).alias("before"))
    )
    # What a conversation shares with a smaller one comes before its first own node.
    nodes = nodes.withColumn("shared", F.min("before").over(Window.partitionBy("conv_id"))).checkpoint()
    own = nodes.groupBy("conv_id").agg(F.min("shared").alias("shared"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    members = ends.join(own, "conv_id", "left").select("conv_id", F.coalesce("shared", "total").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    sums = _prefixes(blocks.join(members, "conv_id"), "sum(shared) AS all_shared, sum(leaf) AS n_leaves").select(*PATH, "all_shared", "n_leaves")
    saved = F.col("all_shared") - F.col("shared") - (F.col("n_convs") - 1) * F.col("before")
    nodes = nodes.join(sums, PATH).select(*PATH, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_chars"))
    return nodes, ends.select("conv_id", *PATH)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each path's id blocks, which come in order, one path after another."""
    path, digest = None, None
    for batch in batches:
        done = []
        for *here, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if here != path:
                if path:
                    done.append((*path, digest.hexdigest()))
                path, digest = here, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))], names=[*PATH, "ends_sha256"])
    if path:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip((*path, digest.hexdigest()), (pa.int64(), pa.int64(), pa.string()))], names=[*PATH, "ends_sha256"])


def tree_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a node, known by conv_id and depth, with a digest of the conversations that end there.

    ends_sha256 is the SHA-256 of their ids, ascending and joined by commas. Ids are joined in
    blocks first, so a node at which very many conversations end is read as few rows.
    """
    nodes, ends = conversation_tree(turns, conversations)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*PATH, F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(ids.alias("ids"))
    digests = blocks.repartition(*PATH).sortWithinPartitions(*PATH, "block").select(*PATH, "ids").mapInArrow(_digests, "path1 long, path2 long, ends_sha256 string")
    return nodes.join(digests, PATH, "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
        F.col("saved_chars").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
