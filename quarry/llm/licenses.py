"""Licence notices in texts, found by a positional index of rare licence words.

The words of the known notices are weighed by how few documents of the corpus
hold them, and the rarest of each notice form an index of word, notice and place.
Each text looks its words up there. Hits at the same distance between place in
the text and place in the notice support one alignment; an alignment with enough
of the notice's weight counts when the notice's key phrase stands in the text.
Three fixed phrases are reported wherever their words follow each other.
Everything is DataFrame functions; texts are scanned and never moved.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from quarry.llm.exact_dedup import fold_ascii
from quarry.sources.tables import read_table

# What separates words: all of ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that are reported at every place, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, notice, and the phrase that a text must hold for the label.
NOTICES = [
    ("agpl", "this work is licensed under the gnu affero general public license", "affero general public license"),
    ("apache-2.0", "licensed under the apache license version 2 0", "apache license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0 1 0 universal", "cc0"),
    ("creative-commons", "this work is licensed under a creative commons attribution license", "creative commons"),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "with or without fee"),
    ("lgpl", "licensed under the gnu lesser general public license", "lesser general public license"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
]


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only) with one space before, between and after them."""
    return F.regexp_replace(F.concat(F.lit(" "), fold_ascii(text), F.lit(" ")), BETWEEN_WORDS, " ")


def spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def places(words: Column, phrase: str) -> tuple[Column, Column, Column]:
    """How often a phrase stands in spaced words, and the first and last place, counted in words."""
    parts = F.split(words, f"(?<= ){re.escape(phrase)}(?= )", -1)
    held = F.contains(words, F.lit(f" {phrase} "))
    last = spaces(words) - 1 - (spaces(F.element_at(parts, -1)) - 1) - (phrase.count(" ") + 1)
    return (
        F.when(held, F.size(parts) - 1).otherwise(0).cast("long"),
        F.when(held, spaces(F.element_at(parts, 1)) - 1),
        F.when(held, last),
    )


def rare_word_index(words: DataFrame, notices: list[tuple[str, str, str]], rarest: int = 5) -> DataFrame:
    """Postings (word, notice, place, weight, of_all) of the rarest words of every notice.

    ``words`` has one array of words per text; how many texts hold a word is counted over all of them.
    """
    spark = words.sparkSession
    held = [(n, at, w) for n, (_, text, _) in enumerate(notices) for at, w in enumerate(text.split())]
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for _, _, w in held})])
    counts = words.select(F.explode(F.array_intersect("words", vocabulary)).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    total = words.agg(F.count("*").alias("total"))
    postings = spark.createDataFrame(held, "notice int, place int, word string").join(counts, "word", "left").crossJoin(F.broadcast(total))
    postings = postings.withColumn("weight", F.log((F.col("total") + 1) / (F.coalesce("texts", F.lit(0)) + 1)) + 0.01)
    rank = Window.partitionBy("notice").orderBy(F.desc("weight"), "place")
    kept = postings.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= rarest)
    return kept.select("word", "notice", "place", "weight", F.sum("weight").over(Window.partitionBy("notice")).alias("of_all"))


def find_licenses(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    notices: list[tuple[str, str, str]] = NOTICES,
    least: float = 0.7,
) -> DataFrame:
    """Licence phrases and notices of every row.

    Returns key, n_words, n_base (places of the fixed phrases), first_word and
    last_word (their smallest and largest place; null without any), base_labels,
    labels (with those of the notices) and score (share of the best notice's
    weight found, 1 for a fixed phrase, else 0), one row per input row. Labels
    are distinct, sorted and joined by commas, and empty where there are none.
    Null text counts as empty. Rows that share a key, null included, share the
    notices found in any of them.
    """
    rows = docs.select(F.col(key).alias("key"), spaced_words(F.col(text)).alias("spaced"))
    words = rows.select("key", F.split(F.trim("spaced"), " ").alias("words"))

    # The index holds a few words of each notice, whatever the size of the corpus.
    index = F.broadcast(rare_word_index(words, notices))
    hits = (
        words.select("key", F.posexplode("words").alias("at", "word")).join(index, "word")
        .select("key", "notice", (F.col("at") - F.col("place")).alias("shift"), "place", "weight", "of_all").distinct()
    )
    aligned = hits.groupBy("key", "notice", "shift").agg((F.sum("weight") / F.first("of_all")).alias("share")).filter(F.col("share") >= least)
    found = aligned.groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("notice", F.lit(True)))).alias("aligned"), F.max("share").alias("share"))

    counted = [places(F.col("spaced"), p) for p in PHRASES]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    base = [F.when(n > 0, F.lit(label)) for (n, _, _), label in zip(counted, PHRASES.values())]
    verified = F.array_compact(F.array(*[F.when(F.contains("spaced", F.lit(f" {p} ")), F.lit(n)) for n, (_, _, p) in enumerate(notices)]))
    read = rows.select(
        "key",
        (spaces(F.col("spaced")) - 1).alias("n_words"),
        reduce(Column.__add__, [n for n, _, _ in counted]).alias("n_base"),
        F.array_min(F.array(*[first for _, first, _ in counted])).alias("first_word"),
        F.array_max(F.array(*[last for _, _, last in counted])).alias("last_word"),
        F.array_compact(F.array(*base)).alias("base"),
        verified.alias("verified"),
    )
    both = read.join(found.withColumnRenamed("key", "_key"), F.col("key").eqNullSafe(F.col("_key")), "left")
    confirmed = F.filter("verified", lambda n: F.coalesce(F.element_at("aligned", n), F.lit(False)))
    names = F.array(*[F.lit(label) for label, _, _ in notices])
    both = both.withColumn("more", F.coalesce(F.transform(confirmed, lambda n: F.get(names, n)), F.array().cast("array<string>")))
    text_of = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return both.select(
        F.col("key").alias(key),
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        text_of(F.col("base")).alias("base_labels"),
        text_of(F.concat("base", "more")).alias("labels"),
        F.when(F.size("base") > 0, 1.0).when(F.size("more") > 0, F.least("share", F.lit(1.0))).otherwise(0.0).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))
