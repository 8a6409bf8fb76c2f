"""Keyed tables keep stored data safe: merges, appends, emptied partitions, unreadable files."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframes.operators.indicators import rsi_values
from marketframes.operators.merge import missing_rows, upsert, upsert_selected
from marketframes.plans import index_jobs, load_jobs, master_jobs
from marketframes.session import checkpoint_root
from marketframes.sources.feeds import BAR_MEASURES
from marketframes.sources.tables import (append_to_table, merge_into_table, overwrite_snapshot, read_table,
                                         replace_table_rows, write_table)

SCHEMA = T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.LongType()),
                       *[T.StructField(c, T.StringType()) for c in ("a", "b", "c", "d")]])
PARTS = ("a", "b", "c", "d")


def rows(spark, *values):
    return spark.createDataFrame(values, SCHEMA)


def found(spark, path):
    return sorted((r.key, r.value) for r in read_table(spark, path, SCHEMA).collect())


def test_checkpoint_folder_stays_the_same(spark):
    assert len({checkpoint_root(spark) for _ in range(200)}) == 1


def test_unreadable_table_is_not_taken_for_a_missing_one(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(rows(spark, ("x", 1, "1", "1", "1", "1")), path, PARTS)
    part = glob.glob(path + "/*/*/*/*")[0]
    with open(os.path.join(part, "part-damaged.parquet"), "wb") as file:
        file.write(b"deliberately damaged for this test")
    before = sorted(glob.glob(path + "/**/*.parquet", recursive=True))
    with pytest.raises(Exception):
        merge_into_table(spark, path, rows(spark, ("y", 2, "1", "1", "1", "1")), SCHEMA, PARTS,
                         lambda current, batch: current.unionByName(batch))
    assert sorted(glob.glob(path + "/**/*.parquet", recursive=True)) == before


def test_emptied_partition_is_removed_and_others_stay(spark, tmp_path):
    path = str(tmp_path / "table")
    batch = rows(spark, ("x", 1, "1", "1", "1", "2023"), ("y", 2, "1", "1", "1", "2024"), ("z", 3, "2", "1", "1", "2024"))
    write_table(batch, path, PARTS)
    replace_table_rows(spark, path, SCHEMA, PARTS, batch.where("key = 'y'").select(*PARTS),
                       lambda current: current.where(F.lit(False)))
    assert found(spark, path) == [("x", 1), ("z", 3)]


def test_adding_rows_leaves_stored_files_in_place(spark, tmp_path):
    path = str(tmp_path / "table")
    write_table(rows(spark, ("x", 1, "1", "1", "1", "1")), path, PARTS)
    before = set(glob.glob(path + "/**/*.parquet", recursive=True))
    batch = rows(spark, ("x", 9, "1", "1", "1", "1"), ("y", 2, "1", "1", "1", "1")).withColumn("line", F.lit(1))
    append_to_table(spark, path, batch, SCHEMA, PARTS,
                    lambda current, new: missing_rows(current, new, ["key"], ["line"]))
    assert found(spark, path) == [("x", 1), ("y", 2)]
    assert before < set(glob.glob(path + "/**/*.parquet", recursive=True))


def wide_batch(spark, path):
    """A table of one row at ``path`` and a batch that brings its key in 3000 partitions, last in the stored one."""
    write_table(rows(spark, ("x", -1, "a", "1", "1", "1")), path, PARTS)
    return spark.range(3000).select(
        F.lit("x").alias("key"), F.col("id").alias("value"), F.when(F.col("id") == 2999, "a").otherwise("b").alias("a"),
        F.when(F.col("id") == 2999, "1").otherwise((F.col("id") % 7).cast("string")).alias("b"),
        F.when(F.col("id") == 2999, "1").otherwise((F.col("id") % 11).cast("string")).alias("c"),
        F.when(F.col("id") == 2999, "1").otherwise(F.col("id").cast("string")).alias("d"), F.col("id").alias("line"))


def test_upsert_takes_a_batch_for_thousands_of_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_into_table(spark, path, wide_batch(spark, path), SCHEMA, PARTS,
                     lambda current, batch: upsert(current, batch, ["key"], ["line"]))
    assert found(spark, path) == [("x", 2999)]


def test_missing_rows_of_thousands_of_partitions_are_found(spark, tmp_path):
    path = str(tmp_path / "table")
    batch = wide_batch(spark, path)
    new = batch.where("line = 2999").withColumn("key", F.lit("y"))
    append_to_table(spark, path, batch.unionByName(new), SCHEMA, PARTS,
                    lambda current, batch: missing_rows(current, batch, ["key"], ["line"]))
    assert found(spark, path) == [("x", -1), ("y", 2999)]


def test_selected_upsert_takes_a_batch_for_thousands_of_partitions(spark, tmp_path):
    path = str(tmp_path / "table")
    merge_into_table(spark, path, wide_batch(spark, path), SCHEMA, PARTS,
                     lambda current, batch: upsert_selected(current, batch, ["key"], ["line"], ["value"]))
    assert found(spark, path) == [("x", 2999)]


def test_security_master_replaces_an_older_table(spark, sf_small, tmp_path):
    path = str(tmp_path / "master")
    overwrite_snapshot(spark.createDataFrame([("gone",)], "symbol string"), path)
    table = master_jobs.build_security_master_job(spark, sf_small, path)
    assert table.where("symbol = 'gone'").isEmpty() and not table.isEmpty()


def test_index_bars_load_in_halves_and_by_code(spark, tmp_path):
    def bar(code, close, hour):
        return (code, dt.date(2024, 1, 2), "daily", *[close if c != "volume" else 1 for c in BAR_MEASURES],
                dt.datetime(2024, 1, 2, hour))
    types = ["volume bigint" if c == "volume" else f"{c} double" for c in BAR_MEASURES]
    ddl = "index_code string, trade_date date, period string, " + ", ".join(types) + ", landed_at timestamp"
    early = spark.createDataFrame([bar("000001", 1.0, 1), bar("000300", 5.0, 1)], ddl)
    late = spark.createDataFrame([bar("000001", 2.0, 2)], ddl)
    catalog = spark.createDataFrame([("000001", "one", 1)], "index_code string, index_name string, list_pos bigint")
    for name, batches in (("a", (early, late)), ("b", (late, early))):
        for batch in batches:
            table = index_jobs.load_index_bars(spark, batch, catalog, str(tmp_path / name))
        assert sorted((r.index_code, r.close) for r in table.collect()) == [("000001", 2.0), ("000300", 5.0)]
    chosen = index_jobs.load_index_bars(spark, early, catalog, str(tmp_path / "c"), codes=["000300"])
    assert [r.index_name for r in chosen.collect()] == ["unknown index"] or chosen.count() == 1


def test_rsi_holds_its_value_over_flat_closes():
    values = rsi_values([10.0, 11.0, 10.5, 12.0] + [12.0] * 600, 3)
    assert values[3] == pytest.approx(100 * 2.5 / 3.0)
    assert values[-1] == pytest.approx(values[3])
    assert rsi_values([5.0] * 10, 3)[-1] == 0.0


def test_refreshes_leave_one_bar_a_month_and_keep_bars_without_daily_rows(spark, tmp_path):
    def bar(day, period, close, batch):
        return ("600000", day, period, "", close, close, close, close, 1.0, 0.0, 0.0, 0.0, 0.0, 1, batch, 1,
                dt.datetime(2024, 12, 1) + dt.timedelta(hours=batch))
    feed = spark.createDataFrame(
        [bar("2024-06-28", "monthly", 6.0, 1), bar("2024-07-31", "monthly", 7.0, 1), bar("2024-06-27", "daily", 5.0, 1),
         bar("2024-06-28", "daily", 6.0, 1)],
        "symbol string, trade_date string, period string, adjust string, open double, close double, high double, "
        "low double, amount double, amplitude double, pct_change double, change double, turnover double, "
        "volume bigint, batch_id bigint, line_no bigint, landed_at timestamp")
    for name, days in (("a", ("2024-11-30", "2024-12-11")), ("b", ("2024-12-11", "2024-11-30"))):
        for day in days:
            table = load_jobs.refresh_bars(spark, feed, None, str(tmp_path / name), day)
        months = sorted(r.trade_date.month for r in table.where("freq = 'monthly'").collect())
        assert months == [6, 7]
