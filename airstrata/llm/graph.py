"""Checkpointed steps, and connected components of an edge table as rounds of joins."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.session import checkpoint_root


#: A key with more than this part of all rows counts as frequent, so fewer than so many keys do.
FREQUENT_PART = 1000
#: A table of so few keys goes to every task as a whole.
FEW_KEYS = 10_000


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of frames that are no longer referenced.

    It does so only once the driver's garbage is collected, which can take very long on a
    driver that has little to do. Call it after a frame has been replaced by its checkpoint.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def with_facts(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """All `rows` with the columns of the one row of `facts` that has their `key`; null where none has.

    `facts` also has `members`, the number of rows with the key. The few frequent keys' facts go to every
    task, and their rows stay where they are, so no task gets all rows of a key.
    """
    facts = facts.checkpoint()
    n_keys, total = facts.agg(F.count("*"), F.coalesce(F.sum("members"), F.lit(0))).first()
    names = [c for c in facts.columns if c != key]
    if n_keys <= FEW_KEYS:
        known = facts.select(F.col(key).alias("_key"), *names)
        return rows.join(F.broadcast(known), F.col(key) == F.col("_key"), "left").drop("_key")
    packed = facts.select(F.col(key).alias("_key"), F.struct(*names).alias("_fact"), (F.col("members") * FREQUENT_PART > total).alias("_often"))
    often = packed.where("_often").select("_key", F.col("_fact").alias("_known"))
    rows = rows.join(F.broadcast(often), F.col(key) == F.col("_key"), "left").drop("_key")
    # Rows that have their fact already are dealt by all their values instead.
    place = F.when(F.col("_known").isNull(), F.col(key)).otherwise(F.xxhash64(*[c for c in rows.columns if c != "_known"]))
    rows = rows.withColumns({"_place": place, "_open": F.col("_known").isNull()})
    rare = packed.where("not _often").select(F.col("_key").alias("_place"), F.lit(True).alias("_open"), "_fact")
    kept = [c for c in rows.columns if c not in ("_known", "_place", "_open")]
    rows = rows.join(rare, ["_place", "_open"], "left").select(*kept, F.coalesce("_known", "_fact").alias("_fact"))
    return rows.select(*kept, *[F.col(f"_fact.{c}").alias(c) for c in names])


def components(edges: DataFrame) -> DataFrame:
    """node, component: the smallest node reachable over `edges` (columns a and b, no nulls).

    Every round gives each node the smallest label among its neighbours and then that
    label's own label, so long chains shrink quickly. Each round is checkpointed; only
    the count of changed nodes reaches the driver.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = labels.select("node", F.least("node", "low").alias("component")).checkpoint()
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("low"))
        hooked = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("was"), F.least("component", "low").alias("low")
        )
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("lower"))
        labels = hooked.join(roots, hooked.low == roots.root).select("node", "was", F.least("low", "lower").alias("component")).checkpoint()
        if not labels.where("component < was").take(1):
            return labels.select("node", "component")
        labels = labels.select("node", "component")
