"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two documents link when their sets of distinct word shingles overlap by at
least the given percentage of their union.  Shingles are ordered rare first,
by counts over the whole corpus, so two similar sets must share one of the few
rarest (their prefixes).  Candidates meet on a prefix shingle, pass the length,
positional and suffix filters, and are verified once on the whole sets.

Texts with equal sets are one node.  Nodes that share a prefix shingle are first
held against the most typical one only; after that, pairs already connected need
no comparison.  So a group of thousands of copies costs a pass over its members,
not over its pairs, while every pair that could join two groups is still tested.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import checkpoint_root, limit_batches
from .graph import connected_components
from .words import hashed_words, shingles

CELL_BITS = 20
PARTS = 64
PARITY_WORDS = 4
#: Words of the sharper parity that settles single pairs, for sets below and from ``LONG_SET`` shingles.
FINE_WORDS, LONG_SET = (8, 64), 1000
SIGNATURE = ("struct<set_key:binary,size:int,commonness:double,parity:array<bigint>,fine:array<bigint>,"
             "prefix:array<bigint>>")


def prefix_length(size: int, percent: int) -> int:
    """How many of the rarest shingles a set must offer to meet every similar set."""
    return size - (percent * size + 99) // 100 + 1


def count_shingles(texts: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in the one-column frame ``texts``, by hash cell.

    A table of fixed size, summed over every row of the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << CELL_BITS, dtype=np.int64)
        for batch in batches:
            for _, words, bounds in hashed_words(batch.column(0)):
                grams, _ = shingles(words, bounds, width)
                total += np.bincount(grams >> np.uint64(64 - CELL_BITS), minlength=len(total))
        cells = [part.astype("<u4").tobytes() for part in np.split(total, PARTS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int32()), pa.array(cells, pa.binary())],
                                         ["part", "cells"])

    def add(group: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros((1 << CELL_BITS) // PARTS, dtype=np.uint64), 0
        for batch in group:
            part = batch.column("part")[0].as_py()
            for cells in batch.column("cells"):
                total += np.frombuffer(cells.as_buffer(), dtype="<u4")
        yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([total.tobytes()], pa.binary())],
                                         ["part", "cells"])

    schema = "part int, cells binary"
    rows = texts.mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    found = {r.part: np.frombuffer(r.cells, dtype=np.uint64) for r in rows}
    empty = np.zeros((1 << CELL_BITS) // PARTS, dtype=np.uint64)
    return np.concatenate([found.get(part, empty) for part in range(PARTS)])


def _parity(grams: np.ndarray, words: int) -> np.ndarray:
    """One bit for each of ``64 * words`` hash cells: whether an odd number of shingles lies in it."""
    odd = np.bincount(grams & np.uint64(64 * words - 1), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(counts: Broadcast, width: int, percent: int):
    """A column function: text to its set's key, size, rarest shingles and parity bits."""
    @F.arrow_udf(SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        cells, rows = counts.value, []
        for _, words, bounds in hashed_words(texts):
            grams, ends = shingles(words, bounds, width)
            for start, end in zip(ends[:-1], ends[1:]):
                if start == end:
                    rows.append(None)
                    continue
                own = np.unique(grams[start:end])
                often = cells[own >> np.uint64(64 - CELL_BITS)]
                order = np.argsort((often << np.uint64(32)) | (own & np.uint64(0xFFFFFFFF)), kind="stable")
                rarest = order[:prefix_length(len(own), percent)]
                rows.append({"set_key": hashlib.blake2b(own.tobytes(), digest_size=16).digest(),
                             "size": len(own),
                             "commonness": float(np.log1p(often[rarest]).mean()),
                             "parity": _parity(own, PARITY_WORDS),
                             "fine": _parity(own, FINE_WORDS[len(own) >= LONG_SET]),
                             "prefix": own[rarest].view(np.int64)})
        return pa.array(rows, pa.struct([("set_key", pa.binary()), ("size", pa.int32()),
                                         ("commonness", pa.float64()), ("parity", pa.list_(pa.int64())),
                                         ("fine", pa.list_(pa.int64())),
                                         ("prefix", pa.list_(pa.int64()))]))
    return signature


def _overlap(width: int):
    """A column function: two texts to how many distinct shingles they share and hold together."""
    def sets(texts: pa.Array) -> Iterator[np.ndarray]:
        for _, words, bounds in hashed_words(texts):
            grams, ends = shingles(words, bounds, width)
            yield from (np.unique(grams[a:b]) for a, b in zip(ends[:-1], ends[1:]))

    @F.arrow_udf("struct<shared:int,total:int>")
    def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
        counts = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b))
                  for a, b in zip(sets(left), sets(right))]
        shared, total = (np.array(counts, dtype=np.int32).reshape(-1, 2).T)
        return pa.StructArray.from_arrays([pa.array(shared), pa.array(total - shared)], ["shared", "total"])
    return overlap


def _spare(percent: int) -> Column:
    """In how many shingles sets of sizes a.size and b.size may differ and still link."""
    total = F.col("a.size") + F.col("b.size")
    return total - 2 * F.ceil(percent * total / F.lit(100 + percent))


def _may_link(percent: int) -> Column:
    """Length and positional filter: what precedes the first shared shingle is not shared."""
    return ((100 * F.least("a.size", "b.size") >= percent * F.greatest("a.size", "b.size"))
            & (F.col("a.place") + F.col("b.place") <= _spare(percent)))


def _suffix_filter(percent: int) -> Column:
    """Each shingle that only one set holds flips one parity bit, so flipped bits bound the difference."""
    flipped = sum(F.bit_count(F.col("a.parity")[i].bitwiseXOR(F.col("b.parity")[i]))
                  for i in range(PARITY_WORDS))
    return flipped <= _spare(percent)


def _close_pairs(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The suffix filter once more for each pair, on parities that tell long sets apart too."""
    ends = nodes.select("node", "size", "fine")
    flipped = F.aggregate(F.zip_with("a.fine", "b.fine", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                          lambda total, bits: total + bits)
    return (pairs.alias("p").join(ends.alias("a"), F.col("p.a") == F.col("a.node"))
            .join(ends.alias("b"), F.col("p.b") == F.col("b.node"))
            .where((F.size("a.fine") != F.size("b.fine")) | (flipped <= _spare(percent))).select("p.a", "p.b"))


def _pairs(joined: DataFrame) -> DataFrame:
    return joined.select(F.least("a.node", "b.node").alias("a"),
                         F.greatest("a.node", "b.node").alias("b")).distinct()


def _verified(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets overlap enough."""
    pairs = pairs.checkpoint()
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    wanted = nodes.join(ends, "node").select("node", "first")
    whole = (texts.join(broadcast_if_small(wanted), texts["row"] == wanted["first.row"])
             .where(texts["id"].eqNullSafe(F.col("first.id")))
             .select("node", "text").dropDuplicates(["node"]))
    both = (pairs.join(whole.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
            .join(whole.select(F.col("node").alias("b"), F.col("text").alias("right")), "b"))
    return (both.select("a", "b", _overlap(width)("left", "right").alias("found"))
            .where(100 * F.col("found.shared") >= percent * F.col("found.total"))
            .select("a", "b").checkpoint())


def link_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by shingle overlap.

    Returns one row per input row: ``id``, ``row`` (a hash of id and text),
    ``n_shingles``, ``component_id`` (the smallest id in its group, itself
    included) and ``group``, which rows of one group share.  A-Z and a-z are
    equal; words are split at ASCII white space.  A text shorter than ``width``
    words is one shingle.  A null text or one without words links with nothing:
    size 0, null ``group``, its own id.  Rows with a null id take part, but
    their id is never a group's smallest unless the group has no other.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    limit_batches(spark)
    texts = docs.select(F.col(id_column).alias("id"), F.xxhash64(id_column, text_column).alias("row"),
                        F.col(text_column).alias("text"))
    counts = spark.sparkContext.broadcast(count_shingles(texts.select("text"), width))
    rows = (texts.select("id", "row", _signatures(counts, width, percent)("text").alias("signature"))
            .select("id", "row", "signature.*").checkpoint())
    nodes = (rows.where("set_key IS NOT NULL").groupBy("set_key")
             .agg(F.min(F.struct("id", "row")).alias("first"), F.min("id").alias("least_id"),
                  *[F.any_value(c).alias(c) for c in ("size", "commonness", "parity", "fine", "prefix")])
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())

    tokens = nodes.select("node", "size", "commonness", F.posexplode("prefix").alias("place", "token"))
    met = (tokens.groupBy("token").agg(F.count("*").alias("n"), F.min("place").alias("nearest"))
           .where("n > 1").select("token", "nearest"))
    shared = (tokens.join(met, "token")
              .where(percent * (F.col("place") + F.col("nearest")) <= (100 - percent) * F.col("size"))
              .drop("nearest").checkpoint())

    typical = (shared.groupBy("token")
               .agg(F.max(F.struct("commonness", "node", "size", "place")).alias("top"))
               .select("token", "top.*"))
    near = (shared.alias("a").join(typical.alias("b"), "token").where("a.node <> b.node").where(_may_link(percent))
            .groupBy("a.node").agg(F.max(F.struct("b.commonness", "b.node")).alias("top"))
            .select(F.least("node", "top.node").alias("a"), F.greatest("node", "top.node").alias("b")).distinct())
    near = _close_pairs(near, nodes, percent)
    links = _verified(near, nodes, texts, width, percent)
    labels = connected_components(links)

    apart = (shared.join(broadcast_if_small(labels), "node", "left")
             .withColumn("label", F.coalesce("label", "node")))
    mixed = apart.groupBy("token").agg(F.min("label").alias("low"), F.max("label").alias("high"))
    apart = (apart.join(mixed.where("low <> high").select("token"), "token")
             .join(nodes.select("node", "parity"), "node").checkpoint())
    rest = (apart.alias("a").join(apart.alias("b"), "token").where("a.label < b.label")
            .where(_may_link(percent)).where(_suffix_filter(percent)))
    tried = near.select("a", "b")
    rest = _close_pairs(_pairs(rest).join(tried, ["a", "b"], "left_anti"), nodes, percent)
    links = links.union(_verified(rest, nodes, texts, width, percent))
    labels = connected_components(links)

    grouped = nodes.select("set_key", "node", "least_id").join(labels, "node", "left")
    least = grouped.where("label IS NOT NULL").groupBy("label").agg(F.min("least_id").alias("linked_id"))
    grouped = (grouped.join(least, "label", "left")
               .select("set_key", F.coalesce("label", "node").alias("group"),
                       F.when(F.col("label").isNull(), F.col("least_id"))
                       .otherwise(F.col("linked_id")).alias("component_id")))
    return (rows.join(grouped, "set_key", "left")
            .select("id", "row", F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("n_shingles"),
                    F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id"))
                    .alias("component_id"), "group"))


def keep_one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """Drop all but one document of each near-duplicate group: the one with the smallest id.

    Documents without words stay.  All columns of ``docs`` are returned.
    """
    linked = link_documents(docs, id_column, text_column, width, percent).checkpoint()
    order = F.struct(F.col("id").isNull(), F.col("id"), F.col("row"))
    best = linked.where("group IS NOT NULL").groupBy("group").agg(F.min(order).alias("best"), F.count("*").alias("n"))
    crowded = linked.join(best.where("n > 1"), "group")
    dropped = crowded.where(order != F.col("best")).select("id", "row").distinct()
    repeated = (crowded.where(order == F.col("best")).groupBy("id", "row").count()
                .where("count > 1").select("id", "row").checkpoint())

    row = F.xxhash64(docs[id_column], docs[text_column])

    def matching(keys: DataFrame) -> Column:
        return (row == keys["row"]) & docs[id_column].eqNullSafe(keys["id"])

    kept = docs.join(broadcast_if_small(dropped), matching(dropped), "left_anti")
    if repeated.isEmpty():
        return kept
    return (kept.join(repeated, matching(repeated), "left_anti")
            .union(kept.join(repeated, matching(repeated), "left_semi").dropDuplicates([id_column, text_column])))


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents on three-word shingles at 90 percent overlap."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    linked = link_documents(docs, width=3, percent=90)
    return linked.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")
