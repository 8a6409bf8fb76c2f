"""Language identification by Bayesian evidence fusion.

Four kinds of evidence meet in one posterior per text: how likely its letter
triples are in each language, the language its markup declares, the country
suffix of its address, and how often its host carries each language.  Host
shares are smoothed towards those of the host's domain, and these towards the
whole corpus, so rare hosts borrow from their parents.
"""

from __future__ import annotations

import html
import os
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.joins import broadcast_if_small
from ..session import checkpoint_root, limit_batches
from .url_rules import split_address
from .words import row_bytes

LANGUAGES = ("de", "en", "es", "fr")
UNKNOWN = "und"
TRIPLE_BITS = 16
#: Bytes of text that are worked on at once; each takes about 60 bytes of memory.
SLICE_BYTES = 1 << 16
#: Country suffixes whose sites are mostly in one language.
SUFFIX_LANGUAGES = {"de": "de", "at": "de", "uk": "en", "us": "en", "au": "en", "ie": "en",
                    "es": "es", "mx": "es", "ar": "es", "cl": "es", "fr": "fr"}
#: How often a declared language and a country suffix are right.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Letter triples overlap, so a text counts as at most this many independent ones.
FULL_EVIDENCE = 60.0
#: Rows that the host shares of a parent count for.
PARENT_WEIGHT = 20.0
#: What readers of a page do not see; parts that are never closed run to its end.
UNSEEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|template)\b.*?(?:</\1\s*>|\Z)|</?[a-z!?][^>]*(?:>|\Z)",
                    re.IGNORECASE | re.DOTALL)


def _triples(data: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash cells of all letter triples within a row, and their rows; digits and signs are gaps.

    ``row`` is the row that each byte of ``data`` belongs to.
    """
    fold = np.arange(256, dtype=np.uint32)
    fold[ord("A"):ord("Z") + 1] += 32
    letter = np.zeros(256, dtype=bool)
    letter[[*range(ord("a"), ord("z") + 1), *range(128, 256)]] = True
    fold[~letter[fold]] = 32
    code = fold[data]
    if len(code) < 3:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    cells = (code[:-2] * 0x9E3779B1 ^ code[1:-1] * 0x85EBCA6B ^ code[2:] * 0xC2B2AE35).astype(np.uint32)
    use = (row[:-2] == row[2:]) & ((code[:-2] != 32) | (code[1:-1] != 32)) & (code[1:-1] != 32)
    return (cells * np.uint32(0x27D4EB2F) >> np.uint32(32 - TRIPLE_BITS))[use], row[:-2][use]


def _slices(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The triples of a text column, a bounded number at a time, however long a text is."""
    data, bounds = row_bytes(texts)
    for start in range(bounds[0], bounds[-1], SLICE_BYTES):
        end = min(start + SLICE_BYTES + 2, bounds[-1])
        yield _triples(data[start:end], np.searchsorted(bounds, np.arange(start, end), side="right") - 1)


def learn_letters(docs: DataFrame, languages: Sequence[str] = LANGUAGES) -> np.ndarray:
    """Log probabilities of letter triples, one row per language and a flat one for "none of these".

    ``docs`` has the columns ``text`` and ``declared``; rows that declare another
    language or none are not used.  Counts are summed per language before they
    leave the cluster, so what arrives has a fixed size.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), 1 << TRIPLE_BITS), dtype=np.int64)
        for batch in batches:
            declared = np.array([languages.index(x) if x in languages else -1
                                 for x in batch.column("declared").to_pylist()], dtype=np.int64)
            for cells, row in _slices(batch.column("text")):
                spoken = declared[row]
                for language in np.unique(spoken[spoken >= 0]):
                    total[language] += np.bincount(cells[spoken == language], minlength=total.shape[1])
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(languages)), pa.int32()), pa.array([x.tobytes() for x in total], pa.binary())],
            ["language", "counts"])

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, language = np.zeros(1 << TRIPLE_BITS, dtype=np.int64), 0
        for batch in group:
            language = batch.column("language")[0].as_py()
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array([language], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         ["language", "counts"])

    schema = "language int, counts binary"
    used = docs.select("text", "declared").where(F.col("declared").isin(list(languages)))
    counts = np.zeros((len(languages), 1 << TRIPLE_BITS))
    for row in used.mapInArrow(count, schema).groupBy("language").applyInArrow(add, schema).collect():
        counts[row.language] = np.frombuffer(row.counts, dtype=np.int64)
    smooth = counts + 0.1
    known = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return np.vstack([known, np.full((1, 1 << TRIPLE_BITS), -TRIPLE_BITS * np.log(2) + 1.0)])


def letter_evidence(model: np.ndarray, session: SparkSession):
    """A column function: text to its log likelihood in each language, then in none of them.

    A text without letters gives an empty list.
    """
    shared = session.sparkContext.broadcast(np.ascontiguousarray(model.T))

    @F.arrow_udf("array<double>")
    def evidence(texts: pa.Array) -> pa.Array:
        table = shared.value
        counts, sums = np.zeros(len(texts)), np.zeros((len(texts), table.shape[1]))
        for cells, row in _slices(texts):
            if len(row):
                low, high = row[0], row[-1] + 1
                counts[low:high] += np.bincount(row - low)
                for language, column in enumerate(table.T):
                    sums[low:high, language] += np.bincount(row - low, weights=column[cells])
        scores = sums / np.maximum(counts, 1)[:, None] * np.minimum(counts, FULL_EVIDENCE)[:, None]
        ends = np.concatenate(([0], np.cumsum(np.where(counts > 0, table.shape[1], 0))))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(scores[counts > 0].ravel()))
    return evidence


def _vector(values: Sequence[Column]) -> Column:
    return F.array(*values)


def _posterior(log_terms: Column) -> Column:
    """Log scores to probabilities."""
    top = F.array_max(log_terms)
    parts = F.transform(log_terms, lambda x: F.exp(x - top))
    total = F.aggregate(parts, F.lit(0.0), lambda a, x: a + x)
    return F.transform(parts, lambda x: x / total)


def _claim(language: Column, right: float, languages: Sequence[str]) -> Column:
    """Log evidence of a stated language; silent when it is missing or not among those known."""
    wrong = (1 - right) / len(languages)
    stated = [F.when(language.isin(list(languages)), F.when(language == x, np.log(right)).otherwise(np.log(wrong)))
              .otherwise(0.0) for x in languages]
    return _vector([*stated, F.when(language.isin(list(languages)), float(np.log(wrong))).otherwise(0.0)])


def _sum(*vectors: Column) -> Column:
    total = vectors[0]
    for vector in vectors[1:]:
        total = F.zip_with(total, vector, lambda a, b: a + b)
    return total


def identify_languages(docs: DataFrame, text: Column, declared: Column, host: Column,
                       languages: Sequence[str] = LANGUAGES, fit_rows: int = 50_000) -> DataFrame:
    """Add ``language`` and ``language_probability`` to ``docs``.

    ``declared`` is the language that markup or metadata states (its primary
    subtag counts), ``host`` the address's host; either may be null.  The letter
    model is fitted on about ``fit_rows`` rows with a declared language, picked
    by a hash of their text; host shares come from all rows.  Texts without
    letters (null and empty ones too) and texts unlike all ``languages`` get
    "und".  On a tie the language first in order wins.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    limit_batches(spark)
    declared = F.lower(F.regexp_extract(F.coalesce(declared, F.lit("")), "^[A-Za-z]+", 0))
    host = F.lower(F.coalesce(host, F.lit("")))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), text.alias("text"),
                       declared.alias("declared"), host.alias("host"),
                       F.substring_index(host, ".", -2).alias("domain"))
    share = min(1.0, fit_rows / max(docs.count(), 1))
    picked = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)
    model = learn_letters(rows.where(picked), languages)
    suffix = F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair])
    suffix = F.try_element_at(suffix, F.substring_index("host", ".", -1))
    own = rows.withColumn("letters", letter_evidence(model, spark)("text")).withColumn(
        "own", F.when(F.size("letters") > 0, _sum(F.col("letters"), _claim(F.col("declared"), DECLARED_RIGHT, languages),
                                                  _claim(suffix, SUFFIX_RIGHT, languages))))
    names = [*languages, UNKNOWN]
    prior = _host_shares(own.where("own IS NOT NULL").select("host", "domain", _posterior(F.col("own")).alias("p")),
                         len(names))
    fused = own.join(broadcast_if_small(prior.withColumnRenamed("host", "known_host")),
                     F.col("host") == F.col("known_host"), "left")
    chance = _posterior(_sum(F.col("own"), F.transform("shares", lambda x: F.log(x))))
    best = F.array_max("chance")
    return (fused.withColumn("chance", chance)
            .select("row.*", F.when(F.col("own").isNull(), UNKNOWN)
                    .otherwise(F.element_at(F.array(*map(F.lit, names)), F.array_position("chance", best).cast("int")))
                    .alias("language"), F.coalesce(best, F.lit(1.0)).alias("language_probability")))


def _host_shares(beliefs: DataFrame, size: int) -> DataFrame:
    """Language shares of each host, smoothed towards its domain's, and those towards the corpus's."""
    sums = [F.sum(F.col("p")[i]).alias(f"p{i}") for i in range(size)]
    hosts = beliefs.groupBy("host", "domain").agg(*sums).checkpoint()
    domains = hosts.groupBy("domain").agg(*[F.sum(f"p{i}").alias(f"d{i}") for i in range(size)])
    total = hosts.agg(*[F.sum(f"p{i}") for i in range(size)]).first()
    total = np.array([x or 0.0 for x in total]) + 1.0
    total = total / total.sum()

    def smoothed(column: str, parent: Sequence[Column]) -> list[Column]:
        own = sum(F.col(f"{column}{i}") for i in range(size))
        return [(F.col(f"{column}{i}") + PARENT_WEIGHT * parent[i]) / (own + PARENT_WEIGHT) for i in range(size)]

    return (hosts.join(domains, "domain")
            .select("host", _vector(smoothed("p", smoothed("d", [F.lit(float(x)) for x in total]))).alias("shares"))
            .checkpoint())


@F.arrow_udf(StringType())
def visible_text(pages: pa.Array) -> pa.Array:
    """The text of HTML pages without markup, scripts and styles, character references resolved."""
    return pa.array([None if page is None else html.unescape(UNSEEN.sub(" ", page)) for page in pages.to_pylist()],
                    pa.string())


def page_languages_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of every web page, and whether it is one of those wanted."""
    pages = spark.read.parquet(os.path.join(root, "pages.parquet")).select("page_id", "url", "html")
    declared = F.regexp_extract("html", r"""(?i)<html\b[^>]*?\s(?:xml:)?lang\s*=\s*["']?\s*([a-z-]+)""", 1)
    host = F.regexp_replace(split_address(F.col("url"))[0], r"^.*@|\.?(?::[0-9]*)?$", "")
    found = identify_languages(pages, visible_text("html"), declared, host)
    return found.select("page_id", "language", "language_probability", (F.col("language") != UNKNOWN).alias("kept"))


def keep_known_languages(docs: DataFrame, text_column: str = "text", declared_column: str = "lang",
                         host_column: str = "source") -> DataFrame:
    """The rows of ``docs`` whose text is in one of the wanted languages, with all their columns."""
    found = identify_languages(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("whole")),
                               F.col(f"whole.{text_column}"), F.col(f"whole.{declared_column}"),
                               F.col(f"whole.{host_column}"))
    return found.where(F.col("language") != UNKNOWN).select("whole.*")
