"""Removal of word passages that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx
from airstrata.llm.repeats import covered, with_repeats, word_items

WINDOW_WORDS = 35
SEED_WORDS = 8


def without_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and kept_text of every row: its words without repeated passages.

    A word goes when a run of `window` words around it also starts anywhere else in the
    corpus, every occurrence alike. Kept words are joined by one space. Null texts count as empty.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for piece in tx.pieces(b.column(1)):
                w = tx.words(piece)
                cut = np.searchsorted(w.row, np.arange(piece.rows() + 1))
                counts, removed, kept = np.diff(cut), np.zeros(piece.rows(), np.int64), []
                for i, places in enumerate(b.column(2).slice(piece.first, piece.rows())):
                    own = np.arange(cut[i], cut[i + 1])
                    if places.is_valid:
                        own = own[~covered(places.values.to_numpy(), len(own), window)]
                    removed[i] = counts[i] - len(own)
                    at, _ = tx.spans(w.start[own], w.end[own] + 1)
                    out = piece.data[np.minimum(at, len(piece.data) - 1)]
                    out[np.cumsum(w.end[own] + 1 - w.start[own]) - 1] = 0x20
                    kept.append(out[:-1].tobytes().decode())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(piece.first, piece.rows()), pa.array(counts), pa.array(removed), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    rows = with_repeats(documents, word_items, window, min(SEED_WORDS, window), earlier_only=False)
    return rows.mapInArrow(run, rows.select("doc_id", F.lit(0).cast("long").alias("n_words"), F.lit(0).cast("long").alias("n_removed"), F.col("text").alias("kept_text")).schema)


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, removed words and the SHA-256 of what is kept."""
    rows = without_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
