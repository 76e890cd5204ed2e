"""Licence notices in texts: licences named in passing, and notices quoted with small edits.

A notice is indexed under its rarest words in the scanned texts, each with its place in the notice.
Every text's words are looked up in this index. A word that stands at place i of the text and at place j of
the notice votes for a copy that starts at i - j; a notice whose votes meet at one start, give or take a few
words, is a candidate, and counts if the text there holds all phrases that the notice must have.

Everything is column expressions on one row at a time; only the words' document counts are
aggregated, and only the notices' few hundred words among them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of digits, letters and characters outside ASCII; all others separate.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence, and its label.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


class Notice(NamedTuple):
    """A licence's usual notice in lower case without punctuation, and phrases that each copy must hold."""

    label: str
    text: str
    phrases: tuple[str, ...]


_FREE_PROGRAM = (
    "this program is free software you can redistribute it and or modify it under the terms of the gnu {name} as published by the free software foundation "
    "either version {version} of the license or at your option any later version"
)
NOTICES = (
    Notice("gpl", _FREE_PROGRAM.format(name="general public license", version=3), ("gnu general public license", "free software foundation")),
    Notice("lgpl", _FREE_PROGRAM.format(name="lesser general public license", version=3), ("gnu lesser general public license", "free software foundation")),
    Notice("agpl", _FREE_PROGRAM.format(name="affero general public license", version=3), ("gnu affero general public license", "free software foundation")),
    Notice(
        "apache",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
        ("apache license", "except in compliance with the license"),
    ),
    Notice(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction "
        "including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software",
        ("permission is hereby granted free of charge", "without restriction"),
    ),
    Notice(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        ("with or without fee is hereby granted",),
    ),
    Notice(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met redistributions of source code must retain "
        "the above copyright notice this list of conditions and the following disclaimer",
        ("redistribution and use in source and binary forms",),
    ),
    Notice(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of the mpl was not distributed with this file you can obtain one at",
        ("mozilla public license",),
    ),
    Notice(
        "unlicense",
        "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell or distribute this software",
        ("released into the public domain",),
    ),
    Notice("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution", "international license")),
    Notice("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
)
#: Rarest words under which a notice is indexed, and the share of them that has to meet.
INDEXED, LEAST_SHARE = 8, 0.6
#: Words by which the starts that a copy's words vote for may differ, so words can be added or left out.
SLACK = 6


def _spaced(text: str) -> str:
    """Words with a space on both sides each, so a phrase never shares a space with the next one."""
    return "".join(f" {word} " for word in text.split())


def _spaced_text(text: Column) -> Column:
    words = F.btrim(F.regexp_replace(F.lower(F.coalesce(text.cast("string"), F.lit(""))), SEPARATORS, "  "))
    return F.when(words != "", F.concat(F.lit(" "), words, F.lit(" "))).otherwise("")


def _n_words(spaced: Column) -> Column:
    return F.floor((F.char_length(spaced) - F.char_length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2)


def _with_words(documents: DataFrame) -> DataFrame:
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), _spaced_text(F.col("text")).alias("spaced"))
    return rows.withColumns({"n_words": _n_words(F.col("spaced")), "words": F.split(F.btrim("spaced"), "  ")})


def word_index(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES) -> dict[str, list[tuple[int, int]]]:
    """(notice number, place in the notice) for each of the notices' rarest words in `documents`."""
    known = sorted({word for notice in notices for word in notice.text.split()})
    found = F.explode(F.array_intersect("words", F.array(*map(F.lit, known))))
    counts = dict(_with_words(documents).select(found.alias("word")).groupBy("word").count().collect())
    index: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        words = notice.text.split()
        for word in sorted(set(words), key=lambda w: (counts.get(w, 0), words.index(w)))[:INDEXED]:
            index.setdefault(word, []).append((number, words.index(word)))
    return index


def _copies(words: Column, index: dict[str, list[tuple[int, int]]], notices: tuple[Notice, ...]) -> Column:
    """array<label, word, share>: notices that the words quote, where, and the share of indexed words found."""
    place = "array<struct<notice:int,place:int>>"
    entries = F.create_map(*[c for word, places in index.items() for c in (F.lit(word), F.array(*[F.struct(F.lit(n), F.lit(p)) for n, p in places]).cast(place))])
    votes = F.transform(
        words,
        lambda word, i: F.when(
            word.isin(*index), F.transform(F.element_at(entries, word), lambda e: F.struct(e["notice"].alias("notice"), (i - e["place"]).alias("start")))
        ),
    )
    votes = F.array_sort(F.flatten(F.array_compact(votes)))
    indexed = F.array(*[F.lit(min(INDEXED, len(set(n.text.split())))) for n in notices])
    lengths = F.array(*[F.lit(len(n.text.split()) + 2 * SLACK) for n in notices])
    phrases = F.array(*[F.array(*[F.lit(_spaced(p)) for p in n.phrases]) for n in notices])
    labels = F.array(*[F.lit(n.label) for n in notices])

    def share(all_votes: Column, vote: Column, i: Column) -> Column:
        """The share of the notice's indexed words that vote for this start or one soon after."""
        later = [F.get(all_votes, i + k) for k in range(1, INDEXED)]
        met = [F.when((v["notice"] == vote["notice"]) & (v["start"] <= vote["start"] + SLACK), 1).otherwise(0) for v in later]
        return sum(met, F.lit(1)) / F.get(indexed, vote["notice"])

    def candidates(all_votes: Column) -> Column:
        rated = F.transform(all_votes, lambda vote, i: F.struct(vote["notice"].alias("notice"), vote["start"].alias("start"), share(all_votes, vote, i).alias("share")))
        return F.filter(rated, lambda c: c["share"] >= LEAST_SHARE)

    def confirmed(text_words: Column, found: Column) -> Column:
        def holds(c: Column) -> Column:
            here = F.slice(text_words, F.greatest(c["start"] + 1 - SLACK, F.lit(1)), F.get(lengths, c["notice"]))
            here = F.concat(F.lit(" "), F.array_join(here, "  "), F.lit(" "))
            return F.forall(F.get(phrases, c["notice"]), lambda p: F.contains(here, p))

        return F.transform(F.filter(found, holds), lambda c: F.struct(F.get(labels, c["notice"]).alias("label"), c["start"].cast("long").alias("word"), c["share"].alias("share")))

    # An array of one element hands a value to a lambda once, instead of working it out for every element.
    found = F.transform(F.array(votes), candidates)[0]
    return F.transform(F.array(words), lambda text_words: confirmed(text_words, found))[0]


def license_notices(documents: DataFrame, notices: tuple[Notice, ...] = NOTICES, names: dict[str, str] = NAMES) -> DataFrame:
    """doc_id, n_words, named and notices for every row of `documents` (doc_id, text).

    `named` lists the phrases of `names` that the text holds: label, n (places), first and last (word
    numbers from 0). `notices` lists copies of `notices`, exact or with small edits: label, word (about where the
    copy starts) and share (of the indexed words that stand at their places). Letters are compared without
    case. Null, empty and blank texts have no words and empty lists. Rows are judged by themselves, repeated
    rows and null ids too; other columns are ignored. An empty table gives an empty one.
    """
    rows = _with_words(documents)
    spaced, n_words = F.col("spaced"), F.col("n_words")
    named = []
    for phrase, label in names.items():
        p = F.lit(_spaced(phrase))
        places = (F.char_length(spaced) - F.char_length(F.replace(spaced, p, F.lit("")))) / F.char_length(p)
        after = _n_words(F.substring_index(spaced, _spaced(phrase), -1))
        found = F.struct(
            F.lit(label).alias("label"),
            places.cast("long").alias("n"),
            _n_words(F.substring_index(spaced, _spaced(phrase), 1)).alias("first"),
            (n_words - after - len(phrase.split())).alias("last"),
        )
        named.append(F.when(F.contains(spaced, p), found))
    copies = _copies(F.col("words"), word_index(documents, notices), notices)
    return rows.select("doc_id", "n_words", F.array_compact(F.array(*named)).alias("named"), copies.alias("notices"))


def license_report(documents: DataFrame) -> DataFrame:
    """One row a document: words, places that name a licence, labels and a score.

    base_labels come from named licences alone, labels from notices as well. The score is 0 without any sign
    of a licence, 0.5 for a mere name, and rises to 1 with the share of a notice that is quoted.
    """
    base, all_labels = (F.array_join(F.array_sort(F.array_distinct(labels)), ",") for labels in (F.col("named.label"), F.concat("named.label", "notices.label")))
    share = F.coalesce(F.array_max("notices.share"), F.lit(0.0))
    return license_notices(documents).select(
        "doc_id",
        "n_words",
        F.aggregate("named.n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_base"),
        F.array_min("named.first").alias("first_word"),
        F.array_max("named.last").alias("last_word"),
        base.alias("base_labels"),
        all_labels.alias("labels"),
        F.when((F.size("named") > 0) | (F.size("notices") > 0), 0.5 + share / 2).otherwise(0.0).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return license_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
