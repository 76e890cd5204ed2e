"""Line rules: how often a line stands in other documents of the same host.

Lines are normalised and hashed, and each host's distinct documents are counted per line.
Lines in too many of them (menus, notices, licence texts) are removed; a document that
loses most of its words with them is rejected. Simple rules on each text's own words come
first. Everything is column expressions, joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A line is common when more distinct documents of its host hold it, however large the host is.
MOST_DOCUMENTS = 20
#: A document is depleted when common lines hold more than this share of its words.
MOST_REMOVED = 0.5
WINDOW = 5
BLANK = " \t\n\x0b\f\r"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda w: w != "")


def _lines(text: Column) -> Column:
    """The lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, BLANK, "")) > 0)


def text_counts(documents: DataFrame) -> DataFrame:
    """The documents with n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed.

    n_repeat_words counts the words inside five-word windows that the text holds at least
    twice. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "*",
        _words(text).alias("_w"),
        F.length(F.translate(text, BLANK, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        _lines(text).alias("_l"),
    )
    window = ", ".join(f"_w[i + {k}]" for k in range(WINDOW))
    rows = rows.select(
        "*",
        F.size("_w").cast("long").alias("n_words"),
        (F.size("_l") - F.size(F.array_distinct("_l"))).cast("long").alias("n_dup_lines"),
        F.expr(f"if(size(_w) < {WINDOW}, array(), transform(sequence(0, size(_w) - {WINDOW}), i -> xxhash64({window})))").alias("_h"),
    ).drop("_w", "_l")
    # windows found twice or more stand side by side once sorted; their places give the words they cover
    rows = rows.withColumn("_s", F.expr("if(size(array_distinct(_h)) < size(_h), array_sort(transform(_h, (h, i) -> struct(h, i))), array())")).drop("_h")
    rows = rows.withColumn(
        "_p", F.expr("array_sort(transform(filter(_s, (x, k) -> x.h <=> get(_s, k - 1).h or x.h <=> get(_s, k + 1).h), x -> x.i))")
    ).drop("_s")
    covered = f"aggregate(_p, struct(0L as n, -{WINDOW} as last), (a, x) -> struct(a.n + least({WINDOW}, x - a.last) as n, x as last), a -> a.n)"
    rows = rows.withColumn("n_repeat_words", F.expr(covered)).drop("_p")
    return rows.withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))


def _hashed(line: Column) -> Column:
    """A line's hash, with letter case, digits and white space aside."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"), "[ \\t-\\r]+", " "))


def common_lines(documents: DataFrame, host: str = "source") -> DataFrame:
    """row_key, common (hashes of the row's common lines) and n_removed (their words), for rows that have any.

    Exact copies of a text within a host count as one document, so copying a page does not
    make its lines common. A null host is a host of its own.
    """
    rows = documents.select(row_key(), F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("text_id"), "text")
    lines = rows.select("row_key", "host", "text_id", F.explode(_lines(F.col("text"))).alias("line")).select(
        "row_key", "host", "text_id", _hashed(F.col("line")).alias("line"), F.size(_words(F.col("line"))).alias("words")
    )
    often = lines.groupBy("host", "line").agg(F.count_distinct("text_id").alias("docs")).where(F.col("docs") > MOST_DOCUMENTS).select("host", "line")
    copies = rows.groupBy("row_key").agg(F.count("*").alias("rows"))
    found = lines.join(often, ["host", "line"]).groupBy("row_key").agg(F.collect_set("line").alias("common"), F.sum("words").alias("n_removed"))
    return found.join(copies, "row_key").select("row_key", "common", (F.col("n_removed") / F.col("rows")).cast("long").alias("n_removed"))


def row_key() -> Column:
    """Rows with equal id, text and source are judged alike; nothing else is."""
    return F.xxhash64("doc_id", F.coalesce("text", F.lit("")), F.coalesce("source", F.lit(""))).alias("row_key")


def line_rules(documents: DataFrame) -> DataFrame:
    """The documents (doc_id, text, source) with the counts of `text_counts`, n_removed_words,
    clean_text (without common lines) and kept: no simple rule failed and the text is not depleted.
    """
    counted = text_counts(documents.select("doc_id", "text", "source", row_key()))
    rows = counted.join(common_lines(documents), "row_key", "left").withColumn("n_removed_words", F.coalesce("n_removed", F.lit(0)))
    clean = F.array_join(F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("common", _hashed(x))), "\n")
    return rows.withColumn("clean_text", F.when(F.col("common").isNull(), F.col("text")).otherwise(clean)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_removed_words") <= MOST_REMOVED * F.col("n_words"))
    )


def line_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word and line counts and whether the rules keep it."""
    return line_rules(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words"
    )
