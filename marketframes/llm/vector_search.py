"""Exact top-k search by inner product over vectors bucketed by length.

Vectors whose lengths differ by less than a tenth share a bucket.  A query that
already knows k good scores can skip every bucket too short to beat the k-th of
them.  In the others that score, divided by both lengths, is a cosine which
candidates must reach: where it is high, one coordinate's possible range rules
most candidates out; where it is low, only length does.  What is left is verified
by exact products.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import broadcast_if_small
from ..session import checkpoint_root

LENGTH_RATIO = 1.1
#: Rows of a candidate block and of a query block, which bound a task's memory.
CANDIDATES, QUERIES = 16_384, 4_096
#: The longest vectors, held against every query first for a threshold.
SEEDS = 1_024
#: Cosine from which a coordinate's range prunes better than length.
COORDINATE_COSINE = 0.8
FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(rows: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """``id``, ``v`` = floor(scale * x) of every component, and ``length``.

    Left out are vectors that are null, empty or hold a null or non-finite
    component.  A component that does not fit 64 bits is an error.
    """
    def whole(x: Column) -> Column:
        return F.when(F.abs(x * scale) < 2.0**63, F.floor(x * scale)).otherwise(
            F.raise_error(F.lit("a vector component does not fit 64 bits")).cast("long"))
    parts = F.transform(F.col(vector_column).cast("array<double>"), whole)
    finite = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double"))
                      & (F.abs(x.cast("double")) < float("inf")))
    length = F.sqrt(F.aggregate(F.col("v"), F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double")))
    return (rows.where(F.col(vector_column).isNotNull() & finite & (F.size(vector_column) > 0))
            .select(F.col(id_column).cast("long").alias("id"), parts.alias("v"))
            .withColumn("length", length))


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table.column("v").combine_chunks().flatten().to_numpy()
    return flat.reshape(table.num_rows, -1) if table.num_rows else np.zeros((0, 0), dtype=np.int64)


def _products(left: np.ndarray, right: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products: no partial sum exceeds the product of the lengths, so floats do when it is small."""
    if longest < 2**24:
        return (left.astype(np.float32) @ right.astype(np.float32).T).astype(np.int64)
    if longest < 2**53:
        return (left.astype(np.float64) @ right.astype(np.float64).T).astype(np.int64)
    if np.abs(left.astype(np.float64) @ right.astype(np.float64).T).max(initial=0) >= 2.0**63:
        raise OverflowError("an inner product does not fit 64 bits")
    return left.astype(np.int64) @ right.astype(np.int64).T


def _near_on_axis(queries: np.ndarray, candidates: np.ndarray, cosine: np.ndarray) -> np.ndarray:
    """Which unit candidates can reach ``cosine`` with each unit query, judged by the query's largest coordinate."""
    axis = np.abs(queries).argmax(axis=1)
    own = queries[np.arange(len(queries)), axis]
    cosine = np.clip(cosine, -1, 1)
    spread = np.sqrt((1 - cosine**2) * np.clip(1 - own**2, 0, 1)) + 1e-6
    seen = candidates[:, axis].T
    low = np.where(own < -cosine, -1.0, own * cosine - spread)
    high = np.where(own > cosine, 1.0, own * cosine + spread)
    return (seen >= low[:, None] - 1e-6) & (seen <= high[:, None] + 1e-6)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k best candidates of each query in one block, longest candidates first."""
    candidates = candidates.sort_by([("length", "descending"), ("id", "ascending")])
    ids, lengths = candidates.column("id").to_numpy(), candidates.column("length").to_numpy()
    own_ids, own_lengths = queries.column("id").to_numpy(), queries.column("length").to_numpy()
    left, right = _matrix(queries), _matrix(candidates)
    floor = queries.column("floor").fill_null(np.iinfo(np.int64).min).to_numpy().copy()
    best = np.full((len(own_ids), k), np.iinfo(np.int64).min)
    best_ids = np.full((len(own_ids), k), np.iinfo(np.int64).max)
    step = max(1, min(2_048, 4_000_000 // max(len(own_ids), 1)))
    for start in range(0, len(ids), step):
        order = start + np.argsort(ids[start:start + step], kind="stable")
        top = lengths[order].max()
        reach = own_lengths * top
        open_ = np.flatnonzero(reach * (1 + 1e-9) + 1 >= floor)
        if not len(open_):
            break
        chosen = right[order]
        cosine = floor[open_] / np.maximum(reach[open_], 1)
        steep = cosine >= COORDINATE_COSINE
        scores = np.full((len(open_), len(order)), np.iinfo(np.int64).min)
        if (~steep).any():
            scores[~steep] = _products(left[open_[~steep]], chosen, reach[open_].max())
        if steep.any():
            units = chosen / np.maximum(lengths[order], 1)[:, None]
            own = left[open_[steep]] / np.maximum(own_lengths[open_[steep]], 1)[:, None]
            maybe = _near_on_axis(own, units, cosine[steep])
            use = np.flatnonzero(maybe.any(axis=0))
            part = _products(left[open_[steep]], chosen[use], reach[open_].max())
            scores[np.ix_(np.flatnonzero(steep), use)] = np.where(maybe[:, use], part, np.iinfo(np.int64).min)
        scores[own_ids[open_][:, None] == ids[order][None, :]] = np.iinfo(np.int64).min
        for at, row in zip(open_, scores):
            least = max(best[at, -1], floor[at])
            near = np.flatnonzero((row >= least) & (row > np.iinfo(np.int64).min))
            if len(near) > k:
                kth = np.partition(row[near], len(near) - k)[len(near) - k]
                above, ties = near[row[near] > kth], near[row[near] == kth]
                near = np.concatenate((above, ties[:k]))
            if len(near):
                both = np.concatenate((best[at], row[near]))
                both_ids = np.concatenate((best_ids[at], ids[order][near]))
                order_ = np.lexsort((both_ids, ~both))[:k]
                best[at], best_ids[at] = both[order_], both_ids[order_]
                floor[at] = max(floor[at], best[at, -1])
    real = best > np.iinfo(np.int64).min
    return pa.table({"query_id": np.repeat(own_ids, real.sum(axis=1)), "vec_id": best_ids[real], "score": best[real]})


def top_k(rows: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every query row, its own left out.

    Components become floor(scale * x).  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; ties go to the smaller id, and a query with fewer
    candidates gets them all.  Only vectors with as many components as the
    query compare.  Ids are taken as unique: rows that share the query's id are
    not its candidates.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    vectors = (whole_vectors(rows, id_column, vector_column, scale)
               .withColumn("width", F.size("v"))
               .withColumn("bucket", F.floor(F.log(F.greatest("length", F.lit(1.0))) / float(np.log(LENGTH_RATIO)))))
    vectors = vectors.checkpoint()
    queries = vectors.where(is_query)

    seeds = vectors.orderBy(F.desc("length"), "id").limit(SEEDS)
    seeds = spark.sparkContext.broadcast(seeds.select("id", "v", "length", "width").toArrow())

    def with_floor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            floors = np.full(table.num_rows, None, dtype=object)
            for width in set(table.column("width").to_pylist()):
                mine = np.flatnonzero(table.column("width").to_numpy() == width)
                known = seeds.value.filter(pc.equal(seeds.value.column("width"), width))
                own = table.take(mine).append_column("floor", pa.nulls(len(mine), pa.int64()))
                found = _search_block(own, known, k).to_pandas().groupby("query_id").score.agg(["min", "size"])
                enough = found[found["size"] == k]["min"]
                floors[mine] = [int(enough[x]) if x in enough.index else None for x in own.column("id").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(floors), pa.int64())],
                                             [*batch.schema.names, "floor"])

    ddl = "id bigint, v array<bigint>, length double, width int, bucket bigint"
    queries = queries.select("id", "v", "length", "width", "bucket").mapInArrow(with_floor, ddl + ", floor bigint")
    queries = queries.drop("bucket").checkpoint()

    buckets = (vectors.groupBy("width", "bucket").agg(F.count("*").alias("n"), F.max("length").alias("longest"))
               .withColumn("blocks", F.ceil(F.col("n") / CANDIDATES).cast("int")))
    buckets = broadcast_if_small(buckets.checkpoint())
    groups = int(np.ceil(max(queries.count(), 1) / QUERIES))
    share = F.pmod(F.xxhash64("id"), F.lit(groups))
    asked = (queries.join(buckets.drop("n"), "width")
             .where(F.col("floor").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-9) + 1 >= F.col("floor")))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select(F.struct("width", "bucket", "block", share.alias("share")).alias("pair"),
                     "id", "v", "length", "floor"))
    offered = (vectors.join(buckets.select("width", "bucket", "blocks"), ["width", "bucket"])
               .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
               .withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))))
               .select(F.struct("width", "bucket", "block", "share").alias("pair"), "id", "v", "length"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        return _search_block(left, right, k)

    found = asked.groupBy("pair").cogroup(offered.groupBy("pair")).applyInArrow(search, FOUND)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_job(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth embedding, the five others with the largest integer product."""
    vectors = spark.read.parquet(os.path.join(root, "embeddings.parquet"))
    return top_k(vectors, F.col("id") % 50 == 0)
