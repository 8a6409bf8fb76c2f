"""Keyed Parquet tables: write, read back, merge a batch, drop emptied partitions.

A table is a folder of Parquet files partitioned by a few low-cardinality
columns (for bars: adjust, market, freq, year).  Merges read only the partitions
the batch touches (a literal filter on the batch's few partition values, which
Spark applies when it lists the table), compute the new contents, cut the lineage
with ``checkpoint()`` into the session's shared checkpoint folder, and then
overwrite just those partitions (``partitionOverwriteMode=dynamic``).
Untouched partitions are never rewritten.  A re-run of the same batch gives
the same table, so a failed job is simply run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_root


def table_exists(spark: SparkSession, path: str) -> bool:
    """True unless ``path`` is missing or an empty folder.

    An unreadable table counts as existing, so that reading it raises and no
    load takes it for an empty one and writes over it.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return False
    return any(not entry.getPath().getName().startswith(("_", ".")) for entry in files.listStatus(folder))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table, with an explicit schema when given.

    Passing the schema keeps partition values as text (``000001`` stays
    ``000001``) instead of letting inference turn them into numbers.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true")
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite", static: bool = False,
                sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` to ``path``.

    An overwrite replaces only the partitions written, or with ``static``
    the whole table.  A partitioned write is rebalanced on the partition
    columns first: AQE then gathers each table partition into few tasks,
    coalescing small ones and splitting large or skewed ones, so the table
    gets a few right-sized files per partition instead of one small file
    per task and partition.  ``sort_by`` orders rows within each file (after
    the rebalance), so Parquet statistics let readers skip row groups.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode(mode).option("partitionOverwriteMode",
                                        "static" if static else "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_snapshot(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def partition_values(df: DataFrame, partition_by: Sequence[str]) -> list[tuple]:
    """The distinct partition values ``df`` holds.

    A short list, bounded by the number of partitions a table can have (for
    bars: adjust types x markets x frequencies x years), never by its rows.
    """
    rows = df.select(*partition_by).distinct().collect()
    return sorted({tuple(r) for r in rows}, key=lambda t: tuple(str(v) for v in t))


def partition_filter(partition_by: Sequence[str], values: Sequence[tuple]) -> Column:
    """A predicate on partition columns matching exactly ``values``.

    Written as literals, so Spark prunes the other partitions when it lists
    the table and never opens their files (a join on the partition values
    would not be pruned without a selective filter on the other side).
    Values of a column that share all that follows become one ``IN``, and the
    alternatives are joined in pairs: the predicate stays flat enough for Spark
    to analyse when thousands of partitions are touched.
    """
    if not values:
        return F.lit(False)
    column, rest = partition_by[0], partition_by[1:]
    if not rest:
        return _among(column, [v[0] for v in values])
    following: dict = {}
    for first, *others in values:
        following.setdefault(first, set()).add(tuple(others))
    alike: dict = {}
    for first, others in following.items():
        alike.setdefault(frozenset(others), []).append(first)
    terms = [_among(column, firsts) & partition_filter(rest, list(others)) for others, firsts in alike.items()]
    while len(terms) > 1:
        terms = [reduce(or_, terms[i:i + 2]) for i in range(0, len(terms), 2)]
    return terms[0]


def _among(column: str, values: Sequence) -> Column:
    """True where ``column`` holds one of ``values``, which may include null."""
    c = F.col(column)
    if len(set(values)) == 1:
        return c.eqNullSafe(F.lit(values[0]))
    known = [v for v in values if v is not None]
    return c.isin(known) | c.isNull() if len(known) < len(values) else c.isin(known)


def _touched(table: DataFrame, batch: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """The rows of ``table`` in the partitions ``batch`` holds rows for."""
    return table.where(partition_filter(partition_by, partition_values(batch, partition_by)))


def drop_partitions(spark: SparkSession, path: str, schema: T.StructType,
                    partition_by: Sequence[str], values: Sequence[Sequence[str]]) -> None:
    """Remove whole partitions of the table at ``path``.

    Done as an ``INSERT OVERWRITE ... PARTITION (...)`` of no rows through a
    temporary external catalog entry for the folder, so Spark itself clears
    the partition.  ``values`` is the short list of emptied partitions.
    """
    if not values:
        return
    name = f"mf_tmp_{abs(hash(path)) % 10**12}"
    data_cols = [f for f in schema.fields if f.name not in partition_by]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    partitions = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet "
              f"PARTITIONED BY ({partitions}) LOCATION '{path}'")
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        select = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                           for f in data_cols)
        for vals in values:
            spec = ", ".join(f"`{c}` = '{str(v)}'" for c, v in zip(partition_by, vals))
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) "
                      f"SELECT {select} WHERE 1 = 0")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def merge_into_table(spark: SparkSession, path: str, batch: DataFrame, schema: T.StructType,
                     partition_by: Sequence[str],
                     merge: Callable[[DataFrame, DataFrame], DataFrame],
                     sort_by: Sequence[str] = ()) -> None:
    """Merge ``batch`` into the table at ``path`` with ``merge(current, batch)``.

    Only partitions holding batch rows are read and rewritten.  Partitions
    that the merge leaves empty are removed.  The batch is computed once and
    checkpointed, as its partition values and the merge both need it.
    """
    checkpoint_root(spark)
    batch = batch.checkpoint()
    if not table_exists(spark, path):
        empty = spark.createDataFrame([], schema)
        merged = merge(empty, batch)
        write_table(merged.select(*schema.names), path, partition_by, sort_by=sort_by)
        return
    current = _touched(read_table(spark, path, schema), batch, partition_by)
    merged = merge(current, batch).select(*schema.names).checkpoint(eager=True)
    before = {tuple(r) for r in current.select(*partition_by).distinct().collect()}
    after = {tuple(r) for r in merged.select(*partition_by).distinct().collect()}
    write_table(merged, path, partition_by, sort_by=sort_by)
    drop_partitions(spark, path, schema, partition_by, sorted(before - after))


def append_to_table(spark: SparkSession, path: str, batch: DataFrame, schema: T.StructType,
                    partition_by: Sequence[str],
                    new_rows: Callable[[DataFrame, DataFrame], DataFrame],
                    sort_by: Sequence[str] = ()) -> None:
    """Add ``new_rows(current, batch)`` to the table at ``path``; its files stay as they are.

    ``current`` holds the stored rows of the partitions the batch touches.
    The rows to add are fixed by a checkpoint before the first is written.
    """
    checkpoint_root(spark)
    batch = batch.checkpoint()
    current = spark.createDataFrame([], schema)
    if table_exists(spark, path):
        current = _touched(read_table(spark, path, schema), batch, partition_by)
    rows = new_rows(current, batch).select(*schema.names).checkpoint(eager=True)
    write_table(rows, path, partition_by, mode="append", sort_by=sort_by)


def replace_table_rows(spark: SparkSession, path: str, schema: T.StructType,
                       partition_by: Sequence[str], touched: DataFrame,
                       rewrite: Callable[[DataFrame], DataFrame],
                       sort_by: Sequence[str] = ()) -> None:
    """Rewrite the partitions named by ``touched`` (a frame of partition values).

    ``rewrite`` maps those partitions' current rows to their new rows;
    partitions it leaves empty are removed, others are not read or written.
    """
    checkpoint_root(spark)
    current = _touched(read_table(spark, path, schema), touched, partition_by)
    new = rewrite(current).select(*schema.names).checkpoint(eager=True)
    before = {tuple(r) for r in current.select(*partition_by).distinct().collect()}
    after = {tuple(r) for r in new.select(*partition_by).distinct().collect()}
    write_table(new, path, partition_by, sort_by=sort_by)
    drop_partitions(spark, path, schema, partition_by, sorted(before - after))


def merge_whole_table(spark: SparkSession, path: str, batch: DataFrame,
                      merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Merge ``batch`` into the unpartitioned table at ``path`` and rewrite it.

    For small snapshot tables (boards, the security master).  The current
    files are read with schema merging, so columns added by earlier merges
    read null in older files; the merged rows are checkpointed before the
    table is replaced, because Spark cannot overwrite a path it is reading.
    """
    if not table_exists(spark, path):
        merged = merge(spark.createDataFrame([], batch.schema), batch)
        merged.write.mode("overwrite").parquet(path)
        return
    checkpoint_root(spark)
    current = spark.read.option("mergeSchema", "true").parquet(path)
    merged = merge(current, batch).checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
