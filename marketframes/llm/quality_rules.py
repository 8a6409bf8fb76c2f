"""Weakly supervised quality judgement: rules vote or abstain, their accuracies are learnt.

Every text gets counts, the counts let simple rules vote "good", "bad" or
abstain, and expectation-maximisation over the votes of the whole corpus
estimates how often each rule is right.  A text is kept when its posterior
probability of being good reaches one half, so one failed rule no longer
discards it.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root, limit_batches
from .words import WHITE_SPACE, hashed_words, row_bytes, row_chunks, shingles

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
          "n_letters", "n_stopped")
SYMBOLS = np.zeros(256, dtype=np.int64)
SYMBOLS[list(b"#*$%&|<>")] = 1
CAPITALS = np.zeros(256, dtype=np.int64)
CAPITALS[list(range(ord("A"), ord("Z") + 1))] = 1
LETTERS = np.zeros(256, dtype=np.int64)
LETTERS[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC2, 0xF5)]] = 1
STOPS = np.zeros(256, dtype=np.int64)
STOPS[list(b".?")] = 1
REPEAT_WIDTH = 3
#: How often a rule votes "bad" on a bad text and "good" on a good one, before any evidence.
SEES_BAD, SPARES_GOOD = 0.3, 0.98


def _repeated_words(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per row, the words lying in a three-word run that its text holds twice or more."""
    sizes = np.diff(bounds)
    grams, ends = shingles(words, bounds, REPEAT_WIDTH)
    long = np.repeat(sizes >= REPEAT_WIDTH, np.diff(ends))
    row = np.repeat(np.arange(len(sizes)), np.diff(ends))[long]
    first = (np.arange(len(grams)) - np.repeat(ends[:-1], np.diff(ends)))[long] + bounds[row]
    grams = grams[long]
    order = np.lexsort((grams, row))
    same = (grams[order][1:] == grams[order][:-1]) & (row[order][1:] == row[order][:-1])
    repeated = np.union1d(order[1:][same], order[:-1][same])
    covered = np.zeros(len(words) + REPEAT_WIDTH, dtype=np.int64)
    for place in range(REPEAT_WIDTH):
        covered[first[repeated] + place] = 1
    sums = np.concatenate(([0], np.cumsum(covered)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def text_counts(texts: pa.Array) -> pa.Array:
    """Counts of a whole text; a null text has none of anything.

    Words are runs of anything but ASCII white space.  ``word_chars`` are code
    points in words, ``n_symbols`` characters of ``#*$%&|<>``, ``n_lines`` lines
    with a word, ``n_dup_lines`` those equal to an earlier line, and
    ``n_repeat_words`` words in three-word runs found more than once.
    """
    data, bounds = row_bytes(texts)
    found = {name: np.zeros(len(texts), dtype=np.int64) for name in COUNTS}
    for row, words, ends in hashed_words(texts, fold=False):
        found["n_words"][row:row + len(ends) - 1] = np.diff(ends)
        found["n_repeat_words"][row:row + len(ends) - 1] = _repeated_words(words, ends)
    for row, end in row_chunks(bounds):
        own = data[bounds[row]:bounds[end]]
        edges = bounds[row:end + 1] - bounds[row]
        code_points = (~WHITE_SPACE[own] & ((own & 0xC0) != 0x80)).astype(np.int64)
        for name, each in (("word_chars", code_points), ("n_symbols", SYMBOLS[own]),
                           ("n_capitals", CAPITALS[own]), ("n_letters", LETTERS[own]),
                           ("n_stopped", STOPS[own])):
            sums = np.concatenate(([0], np.cumsum(each)))
            found[name][row:end] = sums[edges[1:]] - sums[edges[:-1]]
        raw = own.tobytes()
        for at in range(row, end):
            lines = [x for x in raw[edges[at - row]:edges[at - row + 1]].split(b"\n") if x.strip()]
            found["n_lines"][at] = len(lines)
            found["n_dup_lines"][at] = len(lines) - len(set(lines))
    return pa.StructArray.from_arrays([pa.array(found[name]) for name in COUNTS], list(COUNTS))


def rule_votes(counts: Column) -> dict[str, Column]:
    """Each rule's vote on a struct of text counts: 1 good, 0 bad, null abstains."""
    words, lines = counts["n_words"], counts["n_lines"]

    def rule(value: Column, good: Column, bad: Column) -> Column:
        return F.when(value.isNull(), None).when(bad, 0).when(good, 1)

    symbols = counts["n_symbols"] / F.nullif(words, F.lit(0))
    repeats = counts["n_repeat_words"] / F.nullif(words, F.lit(0))
    length = counts["word_chars"] / F.nullif(words, F.lit(0))
    copies = counts["n_dup_lines"] / F.nullif(lines, F.lit(0))
    capitals = counts["n_capitals"] / F.nullif(counts["n_letters"], F.lit(0))
    letters = counts["n_letters"] / F.nullif(counts["word_chars"], F.lit(0))
    stops = counts["n_stopped"] / F.nullif(words, F.lit(0))
    return {
        "enough_words": rule(words, words >= 50, words < 20),
        "few_symbols": rule(symbols, symbols < 0.02, symbols > 0.1),
        "varied_words": rule(repeats, repeats < 0.2, repeats > 0.5),
        "word_length": rule(length, length.between(3, 9), (length < 2.5) | (length > 12)),
        "varied_lines": rule(copies, (copies < 0.1) & (lines > 3), (copies > 0.5) & (lines > 3)),
        "lower_case": rule(capitals, capitals < 0.2, capitals > 0.5),
        "mostly_letters": rule(letters, letters > 0.88, letters < 0.75),
        "sentences": rule(stops, stops.between(0.01, 0.4), (stops < 0.002) & (words > 100)),
    }


def learn_accuracies(votes: DataFrame, rounds: int = 100) -> dict:
    """Estimate the share of good texts and each rule's accuracies by expectation-maximisation.

    ``votes`` holds one column per rule.  Rows are first counted by vote
    pattern, of which there are at most 3 ** rules whatever the corpus holds;
    the rounds run on those counts.  Rules start out as seldom blaming a good
    text and as seeing 3 in 10 bad ones, each fault being known to few rules; a
    weak prior of that shape keeps "good" from swapping with "bad".
    """
    patterns = votes.groupBy(*votes.columns).count().collect()
    share, right = 0.9, np.repeat([[SEES_BAD], [SPARES_GOOD]], len(votes.columns), axis=1)
    if patterns:
        cast = np.array([[-1 if v is None else v for v in row[:-1]] for row in patterns])
        weight = np.array([row[-1] for row in patterns], dtype=float)
        for _ in range(rounds):
            odds = np.log(share / (1 - share)) + np.where(
                cast == 1, np.log(right[1] / (1 - right[0])),
                np.where(cast == 0, np.log((1 - right[1]) / right[0]), 0)).sum(axis=1)
            good = 1 / (1 + np.exp(-odds))
            prior = 0.01 * weight.sum() + 1
            for truth, belief, usual in ((1, good * weight, SPARES_GOOD), (0, (1 - good) * weight, SEES_BAD)):
                agreed = (belief[:, None] * (cast == truth)).sum(axis=0)
                voted = (belief[:, None] * (cast >= 0)).sum(axis=0)
                right[truth] = np.clip((agreed + usual * prior) / (voted + prior), 0.001, 0.999)
            share = float(np.clip((good * weight).sum() / weight.sum(), 0.01, 0.99))
    return {"good_share": share,
            "rules": {name: (float(right[1][i]), float(right[0][i])) for i, name in enumerate(votes.columns)}}


def quality_probability(votes: dict[str, Column], model: dict) -> Column:
    """The posterior probability that a text with these votes is good."""
    odds = F.lit(float(np.log(model["good_share"] / (1 - model["good_share"]))))
    for name, (good, bad) in model["rules"].items():
        odds = odds + (F.when(votes[name] == 1, float(np.log(good / (1 - bad))))
                       .when(votes[name] == 0, float(np.log((1 - good) / bad))).otherwise(0.0))
    return 1 / (1 + F.exp(-odds))


def judge(docs: DataFrame, counts_column: str = "counts") -> DataFrame:
    """Add ``quality`` (probability) and ``kept`` to rows holding a struct of text counts.

    Texts of fewer than 50 words, or with more than half of their words in
    repeated runs, are never kept; the rules' accuracies are learnt from all
    others, which are the ones they decide on.  Ties at one half are kept.
    """
    limit_batches(docs.sparkSession)
    votes = rule_votes(F.col(counts_column))
    model = learn_accuracies(docs.where(~base_failed(F.col(counts_column)))
                             .select(*[vote.alias(name) for name, vote in votes.items()]))
    return (docs.withColumn("quality", quality_probability(votes, model))
            .withColumn("kept", ~base_failed(F.col(counts_column)) & (F.col("quality") >= 0.5)))


def base_failed(counts: Column) -> Column:
    """Too short, or mostly repeated runs of words."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def keep_good(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with all their columns."""
    judged = judge(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                               text_counts(docs[text_column]).alias("counts")))
    return judged.where("kept").select("row.*")


def document_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Counts, rule verdict and learnt verdict of every document."""
    checkpoint_root(spark)
    limit_batches(spark)
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    judged = judge(docs.select("doc_id", text_counts("text").alias("counts")).checkpoint())
    return judged.select("doc_id", *[f"counts.{name}" for name in COUNTS[:5]],
                         base_failed(F.col("counts")).alias("base_failed"), "kept", "quality")
