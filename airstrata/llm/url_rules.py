"""URL filter: allow and block rules by host and path, and boosted trees for the rest.

The longest rule that fits a URL decides it. URLs without a rule are judged by
gradient-boosted trees over lexical features (lengths, depth, digits, character entropy,
parameters, and how often labelled URLs with the same host ending were blocked).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstrata.session import checkpoint_root

#: (rule, whether it blocks). A rule is a host, with all its subdomains, and the start of a path.
RULES = (("net/", True), ("example.net/en/", False), ("example.com/de/", True), ("org/fr/", False))
#: The trees are fitted on at most so many labelled URLs, drawn by hash.
MAX_TRAINING_URLS = 20_000
FEATURES = ("url_length", "host_length", "path_length", "depth", "labels", "digit_ratio", "hyphens", "entropy", "parameters", "blocked_share")


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_parts(urls: DataFrame) -> DataFrame:
    """The rows with host and path of their url; both are empty for a null url or one without `://`."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "host": _lower(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1)),
        "path": F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1),
    })


def rule_of(rules: Sequence[tuple[str, bool]]) -> Column:
    """The longest rule that fits host and path, or null."""
    out = F.lit(None).cast("string")
    for rule, _ in sorted(rules, key=lambda r: (len(r[0]), r[0])):
        name, slash, path = rule.partition("/")
        fits = ((F.col("host") == name) | F.col("host").endswith(f".{name}")) & F.col("path").startswith(slash + path)
        out = F.when(fits, rule).otherwise(out)
    return out


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def with_features(urls: DataFrame) -> DataFrame:
    """Lexical features of rows with url, host and path."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    size = F.greatest(F.length(url), F.lit(1))
    rows = urls.withColumns({
        "url_length": F.length(url), "host_length": F.length(host), "path_length": F.length(path), "depth": _count(path, "/"),
        "labels": _count(host, "."), "digit_ratio": _count(url, "0123456789") / size, "hyphens": _count(host, "-"),
        "parameters": _count(url, "=&"), "suffix": F.substring_index("host", ".", -2), "_c": F.array_distinct(F.split(url, "")),
    })
    share = F.transform("_c", lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size)
    entropy = F.aggregate(F.filter(share, lambda p: p > 0), F.lit(0.0), lambda a, p: a - p * F.log2(p))
    return rows.withColumn("entropy", entropy).drop("_c")


def judge(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """`urls` (with host and path) with block_score (0 to 1), learned from `labelled` (the same and blocked, boolean).

    When the labels hold one class only, every score is 0 or 1 accordingly; without labels it is 0.
    """
    sample = with_features(labelled.where("blocked is not null")).orderBy(F.xxhash64("url"), "url").limit(MAX_TRAINING_URLS)
    sample = sample.withColumn("label", F.col("blocked").cast("double")).checkpoint()
    low, high = sample.agg(F.min("label"), F.max("label")).first()
    rows = with_features(urls)
    if low is None or low == high:
        return rows.withColumn("block_score", F.lit(float(low or 0))).drop(*FEATURES, "suffix")
    suffixes = sample.groupBy(F.col("suffix").alias("_suffix")).agg(((F.sum("label") + 1) / (F.count("*") + 2)).alias("blocked_share"))

    def vectors(frame: DataFrame) -> DataFrame:
        joined = frame.join(suffixes, F.col("suffix") == F.col("_suffix"), "left").fillna(0.5, ["blocked_share"]).drop("_suffix")
        return VectorAssembler(inputCols=list(FEATURES), outputCol="_features").transform(joined)

    model = GBTClassifier(featuresCol="_features", labelCol="label", predictionCol="_y", maxIter=10, maxDepth=4, seed=7)
    model = model.setProbabilityCol("_p").setRawPredictionCol("_r").fit(vectors(sample))
    scored = model.transform(vectors(rows)).withColumn("block_score", vector_to_array("_p")[1])
    return scored.drop(*FEATURES, "suffix", "_features", "_p", "_r", "_y")


def filter_urls(urls: DataFrame, rules: Sequence[tuple[str, bool]] = RULES, labelled: DataFrame | None = None) -> DataFrame:
    """The rows with host, path, rule, block_score and verdict (allow or block).

    `labelled` holds url and blocked; without it, the URLs that a rule decides are the labels.
    All columns of `urls` are kept; those named like one of the five new ones are replaced.
    """
    checkpoint_root(urls.sparkSession)
    new = ("host", "path", "rule", "block_score", "verdict")
    # The input travels as one column, so that none of its names meets one of a feature.
    rows = with_parts(urls.select("url", F.struct(*[c for c in urls.columns if c not in new]).alias("_row"))).withColumn("rule", rule_of(rules))
    blocks = F.col("rule").isin([r for r, block in rules if block])
    labels = with_parts(labelled) if labelled is not None else rows.where("rule is not null").withColumn("blocked", blocks)
    scored = judge(rows, labels.select("url", "host", "path", "blocked"))
    scored = scored.withColumn("verdict", F.when(F.coalesce(blocks, F.col("block_score") > 0.5), "block").otherwise("allow"))
    return scored.select("_row.*", *new)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's host, path, deciding rule and verdict."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict", "block_score")
