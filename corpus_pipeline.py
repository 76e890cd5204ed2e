"""The corpus pipeline: from collected documents to training tokens, one stage after another.

Each stage takes (spark, docs, sf_dir), works on all rows the stage before it kept, and
returns a DataFrame; `run` writes it as Parquet in the shared work folder and reads it
again for the next stage. All but the last stage return the columns of `documents`.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.llm import decontaminate, near_duplicates, pseudonyms, quality, sentencepieces
from airstrata.session import new_work_dir

#: So many documents are handed to a Python function at once: Spark and the Python worker each hold all of them.
BATCH_ROWS = 1000
#: Documents with a lower quality score go.
LEAST_QUALITY = 0.3


def stage(function: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage whose Python functions get BATCH_ROWS documents at once; the session keeps that setting, as rows are made later."""

    @wraps(function)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
        return function(spark, docs, sf_dir)

    return run_stage


def _new_name(docs: DataFrame, name: str) -> str:
    """`name`, or a longer one that no column of `docs` has."""
    while name in docs.columns:
        name += "_"
    return name


@stage
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on the labelled ones, does not reject."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    name = _new_name(docs, "quality_score")
    return quality.score(docs, model, name).where(F.col(name) >= LEAST_QUALITY).drop(name)


@stage
def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest doc_id."""
    dropped = near_duplicates.near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


@stage
def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item, exact or edited."""
    found = decontaminate.contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


@stage
def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by pseudonyms of the same format."""
    name = _new_name(docs, "n_replaced")
    return pseudonyms.pseudonymize(docs, pseudonyms.session_key(spark), count_name=name).drop(name)


@stage
def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids and the text decoded from them."""
    model = sentencepieces.read_model()
    return sentencepieces.decode(sentencepieces.encode(docs, model), model)


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("personal data", without_personal_data),
    ("SentencePiece coding", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the last stage's rows."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, apply) in enumerate(STAGES):
        path = f"{folder}/{number}.parquet"
        apply(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
