"""Physical plans: filters reach the scan, scans read only used columns, no row-wise Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketframes.plans import bar_jobs, indicator_jobs, series_jobs


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PER_SERIES = [
    bar_jobs.rollup_weekly_job,
    indicator_jobs.calculate_indicators_job,
    series_jobs.fill_forward_job,
    series_jobs.fill_backward_job,
    series_jobs.fill_interpolate_job,
    series_jobs.cleaned_close_panel_job,
]


@pytest.mark.parametrize("job", PER_SERIES, ids=[j.__name__ for j in PER_SERIES])
def test_per_series_plans_stay_partitioned(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "BatchEvalPython" not in plan          # no row-at-a-time Python UDF
    assert "SinglePartition" not in plan          # no window or sort over one task
    assert "PushedFilters: [Or(IsNull(period),Not(In(period" in plan


def test_close_only_jobs_read_only_the_close(spark, sf_small):
    plan = _plan(series_jobs.fill_forward_job(spark, sf_small))
    scan = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert scan and all("amplitude" not in line and "turnover" not in line for line in scan)


def test_date_ranges_reach_the_scan(spark, sf_small):
    for job in (bar_jobs.scan_recent_bars_job, bar_jobs.rollup_range_job):
        pushed = [line for line in _plan(job(spark, sf_small)).splitlines() if "PushedFilters" in line]
        assert pushed and all("GreaterThanOrEqual(trade_date,2024-" in line
                              and "LessThanOrEqual(trade_date,2024-12-31)" in line for line in pushed)


def test_end_of_series_frames_are_running_frames(spark, sf_small):
    plan = _plan(series_jobs.fill_interpolate_job(spark, sf_small))
    assert "unboundedfollowing" not in plan.lower()


def test_merges_read_only_touched_partitions(spark, tmp_path):
    from pyspark.sql import functions as F

    from marketframes.sources.tables import _touched, read_table

    path = str(tmp_path / "t")
    (spark.range(60).select((F.col("id") % 5).cast("string").alias("a"),
                            (F.col("id") % 3).cast("string").alias("b"), "id")
     .write.partitionBy("a", "b").parquet(path))
    batch = spark.createDataFrame([("1", "2", 5), ("4", "0", 9)], "a string, b string, id long")
    touched = _touched(read_table(spark, path), batch, ["a", "b"])
    plan = _plan(touched)
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line]
    assert scan and "<=>" in scan[0]
    assert sorted({(str(r.a), str(r.b)) for r in touched.collect()}) == [("1", "2"), ("4", "0")]


def test_partition_filter_single_column_with_null(spark):
    from marketframes.sources.tables import partition_filter

    df = spark.createDataFrame([("a",), ("b",), (None,), ("c",)], "p string")
    got = sorted(str(r.p) for r in df.where(partition_filter(["p"], [("a",), (None,)])).collect())
    assert got == ["None", "a"]
    assert df.where(partition_filter(["p"], [])).count() == 0


def test_symbol_lookups_are_broadcast(spark, sf_small):
    from marketframes.plans import master_jobs, merge_jobs

    for job in (master_jobs.attach_market_job, merge_jobs.incremental_delta_job):
        plan = _plan(job(spark, sf_small))
        assert "BroadcastHashJoin" in plan, job.__name__


def test_partition_filter_takes_thousands_of_partitions(spark):
    from marketframes.sources.tables import partition_filter

    kept = [(a, str(b), c) for a in ("x", "y", None) for b in range(1500) for c in ("p", None)
            if (b + len(a or "")) % 3 or c]
    df = spark.createDataFrame([(a, str(b), c) for a in ("x", "y", "z", None) for b in range(1501)
                                for c in ("p", "q", None)], "a string, b string, c string")
    got = [tuple(r) for r in df.where(partition_filter(["a", "b", "c"], kept)).collect()]
    assert len(got) == len(kept) and set(got) == set(kept)
