"""Align the tokens that two tokenizers make of the same text.

Both token lists are turned into cumulative byte ends; those of one list are looked
up in a dictionary from end to index of the other.  The ends that both share cut
the lists into groups, the smallest pieces of text on whose borders the tokenizers
agree; inside a group every two tokens with bytes in common are linked.

Counted over a corpus, the links tell which tokens of one vocabulary stand for
which of the other, for example to carry embeddings or teacher scores across.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Iterator, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ..session import limit_batches, scratch_path
from .packing import byte_pair_encoding, byte_pair_ids
from .word_bpe import Recent

#: Pairs whose written form a worker remembers.
KNOWN_PAIRS = 500_000
#: Larger groups that it remembers, and the number of tokens from which it does not.
KNOWN_GROUPS, LONG_GROUP = 100_000, 32
#: Rows of the pair table that are sent to every executor; each takes about 50 bytes.
BROADCAST_PAIRS = 500_000
ALIGNMENT = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,"
             "pairs:array<struct<a:int,b:int,n:int>>>")


def shared_ends(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list precede every position where tokens of both end, in ascending order."""
    b_index = dict(zip(b_ends.tolist(), range(1, len(b_ends) + 1)))
    met = np.fromiter(map(b_index.get, a_ends.tolist(), repeat(0)), np.int64, len(a_ends))
    a_cuts = np.flatnonzero(met)
    return a_cuts + 1, met[a_cuts]


def overlapping(a_sizes: Sequence[int], b_sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Index pairs of tokens that overlap; both lists cover the same bytes."""
    i = j = 0
    a_end, b_end = a_sizes[0], b_sizes[0]
    while True:
        yield i, j
        step_a, step_b = a_end <= b_end, b_end <= a_end
        i, j = i + step_a, j + step_b
        if i == len(a_sizes) or j == len(b_sizes):
            return
        a_end, b_end = a_end + step_a * a_sizes[i], b_end + step_b * b_sizes[j]


class PairNames(dict):
    """How a group of one token each is written, by ``a << 32 | b``."""

    def __missing__(self, pair: int) -> str:
        name = f"{pair >> 32}|{pair & 0xFFFFFFFF}"
        if len(self) < KNOWN_PAIRS:
            self[pair] = name
        return name


class Aligner:
    """Byte-level tokens (A) beside word pieces (B), read from one folder of vocabularies."""

    def __init__(self, folder: str) -> None:
        self.folder, self.names, self.groups = folder, PairNames(), Recent(self._group, KNOWN_GROUPS)
        encoding = byte_pair_encoding(folder)
        self.a_sizes = np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])
        self.pieces = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.b_bytes = [self._piece(token) for token in range(self.pieces.vocab_size())]
        self.b_sizes = np.array(list(map(len, self.b_bytes)))

    def _piece(self, token: int) -> bytes:
        piece = self.pieces.id_to_piece(token)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(token) else piece.replace("▁", " ").encode()

    def _group(self, ids: tuple[tuple[int, ...], tuple[int, ...]]) -> tuple[str, tuple[int, ...]]:
        """A group as text, and its links."""
        a, b = ids
        links = overlapping([self.a_sizes[i] for i in a], [self.b_sizes[j] for j in b])
        return "|".join(",".join(map(str, own)) for own in ids), tuple(a[i] << 32 | b[j] for i, j in links)

    def align(self, text: str) -> tuple[int, int, int, int, str, np.ndarray] | None:
        """Token, group and link counts, the groups as text and every link as ``a << 32 | b``; none if bytes differ."""
        whole, pieces = " " + text, self.pieces.encode(text)
        if b"".join(map(self.b_bytes.__getitem__, pieces)) != whole.encode():
            return None
        a, b = byte_pair_ids(whole, self.folder).astype(np.int64), np.array(pieces, dtype=np.int64)
        a_cuts, b_cuts = shared_ends(np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b]))
        single = (np.diff(a_cuts, prepend=0) == 1) & (np.diff(b_cuts, prepend=0) == 1)
        links = a[a_cuts - 1] << 32 | b[b_cuts - 1]
        groups, more = list(map(self.names.__getitem__, links.tolist())), array("q")
        a_ids, b_ids, others = a.tolist(), b.tolist(), np.flatnonzero(~single)
        bounds = [np.concatenate(([0], cuts))[others + side].tolist() for cuts in (a_cuts, b_cuts) for side in (0, 1)]
        for group, i, i_end, j, j_end in zip(others.tolist(), *bounds):
            own = tuple(a_ids[i:i_end]), tuple(b_ids[j:j_end])
            groups[group], linked = self.groups[own] if len(own[0]) + len(own[1]) < LONG_GROUP else self._group(own)
            more.extend(linked)
        links = np.concatenate((links[single], np.frombuffer(more, np.int64)))
        return len(a), len(b), len(groups), len(links), ";".join(groups), links


@functools.lru_cache(maxsize=1)
def aligner(folder: str) -> Aligner:
    return Aligner(folder)


def align_tokens(tokenizer_dir: str | None = None):
    """A column function: whole text to the alignment of its byte-level (A) and word-piece (B) tokens.

    The text is read with one space before it.  ``groups`` lists the ids as
    ``a1,a2|b1;a3|b2,b3``; ``pairs`` has each linked id pair once, with its number
    of links.  A null or empty text, and one that the word pieces do not restore
    byte for byte, has no tokens: zeros, an empty string, no pairs.  The folder
    defaults to TOKENIZER_DIR.
    """
    @F.arrow_udf(ALIGNMENT)
    def align(texts: pa.Array) -> pa.Array:
        own, counts, groups = aligner(tokenizer_dir or os.environ["TOKENIZER_DIR"]), [], []
        pairs, times, ends = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [0]
        for text in texts:
            found = own.align(text.as_py()) if text.is_valid and len(text.as_py()) else None
            *numbers, written, links = found or (0, 0, 0, 0, "", pairs[0])
            distinct, often = np.unique(links, return_counts=True)
            counts.append(numbers)
            groups.append(written)
            pairs.append(distinct)
            times.append(often)
            ends.append(ends[-1] + len(distinct))
        flat = np.concatenate(pairs)
        linked = pa.StructArray.from_arrays([pa.array((flat >> 32).astype(np.int32)), pa.array(flat.astype(np.int32)),
                                             pa.array(np.concatenate(times).astype(np.int32))], ["a", "b", "n"])
        columns = np.array(counts, dtype=np.int64).reshape(-1, 4).T
        return pa.StructArray.from_arrays(
            [*map(pa.array, columns), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), linked)],
            ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs"])
    return align


def count_pairs(aligned: DataFrame) -> DataFrame:
    """In how many rows each id pair is linked: ``a``, ``b``, ``docs``, and whether no pair with the same ``a`` has more."""
    counted = aligned.select(F.inline("pairs")).groupBy("a", "b").agg(F.count("*").alias("docs")).checkpoint()
    top = counted.groupBy("a").agg(F.max("docs").alias("top"))
    return counted.join(top, "a").select("a", "b", "docs", (F.col("docs") == F.col("top")).alias("best")).checkpoint()


def weigh_links(aligned: DataFrame, pairs: DataFrame, key: str) -> DataFrame:
    """Per ``key``: ``n_best``, links to the usual partner of their A token, and ``count_sum``, the rows behind all links.

    The most frequent pairs, at most ``BROADCAST_PAIRS``, meet the links where they
    are; only links of rarer pairs are shuffled.  Rows without links are absent.
    """
    sizes = pairs.groupBy(F.floor(F.log2("docs")).alias("bits")).count().collect()
    bits = 0
    while sum(row["count"] for row in sizes if row.bits >= bits) > BROADCAST_PAIRS:
        bits += 1
    links = aligned.select(key, F.inline("pairs"))
    common = F.floor(F.log2("docs")) >= bits
    near = links.join(F.broadcast(pairs.where(common)), ["a", "b"], "left")
    rare = near.where("docs IS NULL").select(key, "a", "b", "n").join(pairs.where(~common), ["a", "b"])
    return (near.where("docs IS NOT NULL").unionByName(rare).groupBy(key)
            .agg(F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
                 F.sum(F.col("n") * F.col("docs")).alias("count_sum")))


def align_documents(docs: DataFrame, text: Column, kept: Sequence[str], tokenizer_dir: str | None = None) -> DataFrame:
    """Align the tokens of every row and weigh its links by the whole corpus.

    Returns the ``kept`` columns, ``n_a``, ``n_b``, ``n_groups``, ``n_links``,
    ``groups_sha256`` (a digest of the groups as ``align_tokens`` writes them, empty
    without tokens), ``n_best`` and ``count_sum``.  Repeated rows all count.  The
    alignment is written to the checkpoint folder, so texts are tokenized once.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "alignment")
    limit_batches(spark)
    own = F.struct(*[docs[c] for c in kept]).alias("own")
    rows = docs.select(own, align_tokens(tokenizer_dir)(text).alias("found"))
    (rows.select(F.monotonically_increasing_id().alias("row"), "own", "found.n_a", "found.n_b", "found.n_groups",
                 "found.n_links", F.when(F.col("found.n_a") > 0, F.sha2("found.groups", 256)).otherwise("")
                 .alias("groups_sha256"), "found.pairs").write.parquet(path))
    aligned = spark.read.parquet(path)
    weights = weigh_links(aligned, count_pairs(aligned), "row")
    return (aligned.join(weights, "row", "left")
            .select("own.*", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", F.lit(0)).alias("n_best"),
                    F.coalesce("count_sum", F.lit(0)).alias("count_sum"), "groups_sha256"))


def aligned_documents_job(spark: SparkSession, root: str) -> DataFrame:
    """How the byte-level and word-piece tokens of every document fit together."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    return align_documents(docs, docs["text"], ["doc_id"])
