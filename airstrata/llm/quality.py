"""Quality classifier: hashed word and character n-gram vectors, averaged per document.

Each text is turned into hashed features (words, word pairs and character
n-grams from both ends of each word, all lower-cased; a word that follows itself counts as one common "repeat" pair). Every feature has a learned vector; a document is the mean of its
features' vectors, and a softmax over two outputs gives the probability that the text
is good. Vectors and outputs are learned together by stochastic gradient descent.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import text as tx

BUCKETS = 1 << 18
#: Character n-grams of so many bytes are taken from the start and the end of each word.
AFFIXES = (3,)
DIMENSIONS = 4
#: The feature of a word that follows itself, whichever word it is.
REPEAT = 1
#: The classifier is fitted on at most so many labelled documents and bytes of their text.
MAX_TRAINING_DOCS = 6_000
MAX_TRAINING_BYTES = 24_000_000


def features(piece: tx.Piece) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature) of every word, word pair and word-end n-gram of the piece."""
    data = tx.LOWER[piece.data]
    sums = tx.prefix_sums(data)
    w = tx.words(piece)
    word = tx.range_hash(sums, w.start, w.end)
    pair = tx.gram_hash(word, 2)
    pair[word[1:] == word[: len(pair)]] = REPEAT
    same = w.row[1:] == w.row[: len(pair)]
    rows, found = [w.row, w.row[: len(pair)][same]], [word, pair[same]]
    for n in AFFIXES:
        rows += [w.row, w.row]
        found.append(tx.range_hash(sums, w.start, np.minimum(w.start + n, w.end)) + np.uint64(2 * n))
        found.append(tx.range_hash(sums, np.maximum(w.end - n, w.start), w.end) + np.uint64(2 * n + 1))
    return np.concatenate(rows), (np.concatenate(found) % np.uint64(BUCKETS)).astype(np.int32)


class Model(NamedTuple):
    """What a score needs: each feature's share of the difference of the two outputs."""

    weight: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for piece in tx.pieces(texts):
            row, feature = features(piece)
            total = np.bincount(row, self.weight[feature], minlength=piece.rows())
            out[piece.first : piece.first + piece.rows()] = total / np.maximum(np.bincount(row, minlength=piece.rows()), 1)
        return 1 / (1 + np.exp(-(out + self.bias)))


def fit(texts: list[str | None], good: list[int], epochs: int = 5, rate: float = 0.5, seed: int = 7) -> Model:
    """Learn a model from labelled texts; with one class or no text every score is the class's share."""
    y = np.asarray(good, float)
    share = (y.sum() + 1) / (len(y) + 2)
    bias = np.array([0.0, np.log(share / (1 - share))])
    weight = np.zeros(BUCKETS)
    if not 0 < y.sum() < len(y):
        return Model(weight, float(bias[1]))
    docs = []
    for piece in tx.pieces(pa.array(texts, pa.string())):
        row, feature = features(piece)
        key, count = np.unique(row * BUCKETS + feature, return_counts=True)
        cut = np.searchsorted(key, np.arange(piece.rows() + 1) * BUCKETS)
        docs += [(key[a:b] % BUCKETS, count[a:b] / max(1, count[a:b].sum())) for a, b in zip(cut, cut[1:])]
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-0.5, 0.5, (BUCKETS, DIMENSIONS))
    outputs = rng.uniform(-0.5, 0.5, (DIMENSIONS, 2))
    squares = np.full(BUCKETS, 1e-8)
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for batch in np.array_split(order, max(1, len(order) // 32)):
            sizes = [len(docs[i][0]) for i in batch]
            ids = np.concatenate([docs[i][0] for i in batch])
            shares = np.concatenate([docs[i][1] for i in batch])
            owner = np.repeat(np.arange(len(batch)), sizes)
            used, where = np.unique(ids, return_inverse=True)
            mean = np.stack([np.bincount(owner, shares * vectors[ids, k], minlength=len(batch)) for k in range(DIMENSIONS)], 1)
            logits = mean @ outputs + bias
            p = np.exp(logits - logits.max(1, keepdims=True))
            p /= p.sum(1, keepdims=True)
            p[np.arange(len(batch)), y[batch].astype(int)] -= 1
            back = p @ outputs.T
            step = np.stack([np.bincount(where, shares * back[owner, k], minlength=len(used)) for k in range(DIMENSIONS)], 1)
            squares[used] += (step**2).mean(1)
            vectors[used] -= rate * step / np.sqrt(squares[used])[:, None]
            outputs -= rate * mean.T @ p / len(batch)
            bias -= rate * p.mean(0)
    return Model(vectors @ (outputs[:, 1] - outputs[:, 0]), float(bias[1] - bias[0]))


def train(documents: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS, max_bytes: int = MAX_TRAINING_BYTES) -> Model:
    """Fit on a bounded sample of the labelled documents, drawn by a hash of their id.

    `labels` holds doc_id and quality (0 or 1); rows with a null in either are left out.
    Documents are read until `max_docs` or `max_bytes` of text is reached, each one whole.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("good in (0, 1) and doc_id is not null")
    known = known.groupBy("doc_id").agg(F.max("good").alias("good"))
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))
    texts, good, size = [], [], 0
    for row in rows.limit(max_docs).toLocalIterator():
        size += len(row.text or "")
        if texts and size > max_bytes:
            break
        texts.append(row.text)
        good.append(row.good)
    return fit(texts, good)


def score(documents: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """The documents with a column `name`: the probability (0 to 1) that the text is good.

    Null and empty texts get the model's prior. A column of that name is replaced.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(Model(model.weight.astype(np.float32), model.bias))

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return documents.withColumn(name, rate(F.col("text")))


def held_out(fold: int) -> F.Column:
    """Whether a document belongs to the fold (0 to 4) of its id's CRC-32."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == fold, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its quality score and verdict; labels of held-out documents are never read."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out(0))
    return score(documents, train(documents, labels)).select(
        "doc_id", held_out(0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
