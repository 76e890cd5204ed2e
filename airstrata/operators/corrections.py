"""Corrections: staged readings brought up to the values collected last.

Staging keeps the first row of a reading key. Sources correct readings later; the latest
collected raw row of a key is its correction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.operators.staging import complete_key, extract_payload
from airstrata.spec import KEY, MEASURES


def latest_values(raw: DataFrame) -> DataFrame:
    """Per complete reading key, the measures of its raw row collected last (ties: highest id)."""
    typed = extract_payload(raw, keep=("collected_at",)).where(complete_key())
    newest = F.max_by(F.struct(*MEASURES), F.struct("collected_at", "raw_id"))
    return typed.groupBy(*KEY).agg(newest.alias("_new"))


def corrected(staged: DataFrame, raw: DataFrame) -> DataFrame:
    """All staged rows with corrected measures, and ``corrected``: whether any measure changed.

    A NULL in the correction leaves the staged value. Rows whose key has a NULL part
    have no correction and take no part in the join.
    """
    joined = staged.where(complete_key()).join(latest_values(raw), list(KEY), "left")
    new = {m: F.coalesce(F.col(f"_new.{m}"), F.col(m)) for m in MEASURES}
    changed = F.lit(False)
    for m in MEASURES:
        changed = changed | ~F.equal_null(new[m], F.col(m))
    whole = joined.select(*[new.get(c, F.col(c)).alias(c) for c in staged.columns], changed.alias("corrected"))
    return whole.unionByName(staged.where(~complete_key()).withColumn("corrected", F.lit(False)))


def first_values(raw: DataFrame, keyed: DataFrame) -> DataFrame:
    """new_raw_id and the measures of the earliest raw row for each complete key found in ``keyed``."""
    typed = extract_payload(raw).where(complete_key()).join(keyed.select(*KEY).distinct(), list(KEY), "left_semi")
    first = typed.groupBy(*KEY).agg(F.min_by(F.struct("raw_id", *MEASURES), "raw_id").alias("_first"))
    return first.select(*KEY, F.col("_first.raw_id").alias("new_raw_id"), *[F.col(f"_first.{m}").alias(m) for m in MEASURES])
