"""License notices in texts, found by votes on offset diagonals.

All three-word runs of all texts are joined with those of the license templates.
A run at word p of a text and word q of a template votes for the diagonal p - q:
a notice quoted word for word puts all its votes on one diagonal, and one with
words put in or left out on a few neighbouring ones, which are merged.  What the
votes point at is then verified word by word.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RUN = 3
#: Phrases that count wherever their words stand together, with the labels they give.
PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
#: Opening words of common notices, which may be quoted loosely.
NOTICES = (
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("licensed under the apache license version 2 0", "apache-2"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2"),
    ("all rights reserved", "all-rights-reserved"),
)
#: Share of a notice's words that must be there, and how far merged diagonals may lie apart.
LEAST_COVER, DIAGONAL_GAP = 0.75, 2


def text_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters in lower case; a null text has none."""
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def _runs(words: Column) -> Column:
    """Hashes of all runs of three words."""
    places = F.sequence(F.lit(0), F.size(words) - RUN)
    hashed = F.transform(places, lambda i: F.xxhash64(*[F.get(words, i + n) for n in range(RUN)]))
    return F.when(F.size(words) >= RUN, hashed)


def template_runs(spark: SparkSession) -> DataFrame:
    """Every three-word run of the templates; a table as long as the templates are."""
    rows = [F.struct(F.lit(text).alias("template"), F.lit(label).alias("label"), F.lit(exact).alias("exact"))
            for group, exact in ((PHRASES, True), (NOTICES, False)) for text, label in group]
    words = spark.range(1).select(F.inline(F.array(*rows))).withColumn("wanted", F.split("template", " "))
    return words.select("template", "label", "exact", "wanted", F.posexplode(_runs(F.col("wanted"))).alias("at", "run"))


def find_notices(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Verified notices: ``row`` (hash of the text), ``label``, ``exact``, ``first`` word and ``cover`` from 0 to 1.

    Equal texts are reported once.  ``exact`` rows are the phrases whose words
    stand together, one row per place.
    """
    texts = docs.select(F.xxhash64(text_column).alias("row"), text_words(F.col(text_column)).alias("words"))
    votes = (texts.select("row", "words", F.posexplode(_runs(F.col("words"))).alias("place", "run"))
             .join(F.broadcast(template_runs(docs.sparkSession)), "run"))
    diagonal = F.col("place") - F.col("at")
    same = F.transform("wanted", lambda word, n: F.coalesce(
        F.get("words", F.col("place") - F.col("at") + n) == word, F.lit(False)).cast("int"))
    lines = (votes.select("row", "template", "label", "exact", F.size("wanted").alias("n_wanted"),
                          diagonal.alias("diagonal"),
                          F.aggregate(same, F.lit(0), lambda a, x: a + x).alias("n_same"))
             .groupBy("row", "template", "label", "exact", "n_wanted", "diagonal").agg(F.max("n_same").alias("n_same")))
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1000).over(in_order) > DIAGONAL_GAP)
    merged = (lines.withColumn("part", F.sum(apart.cast("int")).over(in_order))
              .groupBy("row", "template", "label", "exact", "n_wanted", "part")
              .agg(F.min("diagonal").alias("first"), F.sum("n_same").alias("n_same")))
    cover = F.least(F.col("n_same") / F.col("n_wanted"), F.lit(1.0))
    return (merged.select("row", "label", "exact", F.greatest("first", F.lit(0)).cast("long").alias("first"),
                          cover.alias("cover"))
            .where(F.col("cover") >= F.when(F.col("exact"), 1.0).otherwise(LEAST_COVER)))


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every row, with the phrases' places.

    A null, empty or unlicensed text has no places, null word positions, empty
    label lists and score 0.
    """
    exact = F.col("exact")
    found = find_notices(docs, text_column).groupBy("row").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first"))).alias("first_word"),
        F.max(F.when(exact, F.col("first"))).alias("last_word"),
        F.array_join(F.sort_array(F.collect_set(F.when(exact, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.collect_set("label")), ",").alias("labels"), F.max("cover").alias("score"))
    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("row"),
                       F.size(text_words(F.col(text_column))).cast("long").alias("n_words"))
    return (rows.join(found, "row", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"),
                    "first_word", "last_word", F.coalesce("base_labels", F.lit("")).alias("base_labels"),
                    F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score")))


def document_licenses_job(spark: SparkSession, root: str) -> DataFrame:
    """License labels of all documents."""
    return scan_licenses(spark.read.parquet(os.path.join(root, "documents.parquet")))
