"""Removal of byte strings that an earlier document already holds."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx
from airstrata.llm.repeats import byte_items, covered, with_repeats

STRING_BYTES = 50
SEED_BYTES = 20


def without_earlier_strings(documents: DataFrame, length: int = STRING_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (binary) of every row.

    A byte of the UTF-8 text goes when a string of `length` bytes around it also starts in a
    document with a smaller doc_id. What is kept may cut a character in two, so it is
    binary. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in tx.pieces(b.column(1)):
                removed, spans, kept = np.zeros(piece.rows(), np.int64), np.zeros(piece.rows(), np.int64), []
                for i, places in enumerate(b.column(2).slice(piece.first, piece.rows())):
                    own = piece.data[piece.bounds[i] : piece.bounds[i + 1]]
                    if places.is_valid:
                        gone = covered(places.values.to_numpy(), len(own), length)
                        removed[i], spans[i] = gone.sum(), np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1)
                        own = own[~gone]
                    kept.append(own.tobytes())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(piece.first, piece.rows()), pa.array(np.diff(piece.bounds)), pa.array(removed), pa.array(spans), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = with_repeats(documents, byte_items, length, min(SEED_BYTES, length), earlier_only=True)
    count = F.lit(0).cast("long")
    return rows.mapInArrow(run, rows.select("doc_id", count.alias("n_bytes"), count.alias("n_removed"), count.alias("n_spans"), F.col("text").cast("binary").alias("kept")).schema)


def earlier_string_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's size, removed bytes and runs, and the SHA-256 of what is kept."""
    rows = without_earlier_strings(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
