"""Group spelling variants: words that differ by one letter, counted over a corpus.

One inserted, deleted or replaced letter changes at most two entries of a word's
letter multiset.  The alphabet is dealt into parts of about equal use, so two such
words agree on all but two parts.  A word therefore gets one signature for every
choice of two parts to leave out, made of its letters in the others; an equality
join on signatures finds every near pair, and the edit distance settles each.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import checkpoint_root

#: Parts of the alphabet; more give sharper signatures, but more of them.
PARTS = 8
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def near_pairs(words: DataFrame, parts: int = PARTS) -> DataFrame:
    """Pairs ``a`` < ``b`` of ``word`` values that differ by exactly one inserted, deleted or replaced letter.

    ``words`` holds distinct words without nulls.
    """
    letters = (words.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''")
               .groupBy("letter").count().orderBy(F.desc("count"), "letter").collect())
    dealt = ["".join(row.letter for row in letters[part::parts]) for part in range(parts)]
    ordered = F.array_join(F.array_sort(F.split("word", "")), "")
    signatures = [F.xxhash64(F.lit(number), F.translate("ordered", dealt[i] + dealt[j], "") if letters else "ordered")
                  for number, (i, j) in enumerate(combinations(range(parts), 2))]
    signed = (words.select("word", ordered.alias("ordered"))
              .select("word", F.length("word").alias("size"), F.explode(F.array(*signatures)).alias("signature")))
    return (signed.alias("a").join(signed.alias("b"), "signature")
            .where("a.word < b.word AND abs(a.size - b.size) <= 1")
            .where(F.levenshtein("a.word", "b.word", 1) == 1)
            .select(F.col("a.word").alias("a"), F.col("b.word").alias("b")).distinct())


def group_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """For every ``word`` with its count ``n``: its near words and the form it is a variant of.

    Adds ``form``, the near word with the largest count (on a tie the first in
    code-point order), if that is at least ``ratio`` times ``n``, else null;
    ``root``, the last word reached by going from form to form, itself if it has
    none; ``n_near`` and ``form_n``.  Words must be distinct; ``ratio`` must
    exceed 1, so that forms cannot lead in a circle.
    """
    checkpoint_root(words.sparkSession)
    words = words.select("word", "n").checkpoint()
    pairs = near_pairs(words)
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("p")).select(F.col("p.a").alias("word"), F.col("p.b").alias("near"))
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = (both.join(broadcast_if_small(counts), "near").groupBy("word")
            .agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), F.col("near"))).alias("best"))
            .select("word", "n_near", F.col("best.near").alias("form"), (-F.col("best.col1")).alias("form_n")))
    usual = F.col("form_n") >= ratio * F.col("n")
    found = (words.join(best, "word", "left")
             .select("word", F.when(usual, F.col("form")).alias("form"), "n",
                     F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("form_n")).alias("form_n"))
             .checkpoint())
    roots = _roots(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return (found.join(broadcast_if_small(roots), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))


def _roots(steps: DataFrame) -> DataFrame:
    """Follow ``word`` -> ``root`` to the end; every pass doubles the steps taken at once."""
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(broadcast_if_small(onward), "root", "left").checkpoint()
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return steps


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z lower-cased (null: null)."""
    return F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit("[A-Za-z\u00C0-\u00FF]+"), F.lit(0))


def count_words(docs: DataFrame, words: Column, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """Distinct entries ``word`` of the array column ``words`` with their count ``n`` over all rows of ``docs``.

    Words with fewer letters or occurrences are left out, nulls too.
    """
    return (docs.select(F.explode(words).alias("word")).where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def variants_in_texts(docs: DataFrame, text: Column, least_letters: int = 6, least_count: int = 5,
                      ratio: int = 5) -> DataFrame:
    """The words of all texts with their variants' forms, as ``group_variants`` returns them."""
    return group_variants(count_words(docs, letter_runs(text), least_letters, least_count), ratio)
