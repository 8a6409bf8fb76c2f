"""Weekly, monthly and range rollups against SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

from marketframes.functions.calendar import week_end_friday
from marketframes.operators.bars import audit_history
from marketframes.plans import bar_jobs
from oracle import assert_same_rows, duckdb_frame


def test_weekly_matches_sql(spark, sf_mid):
    assert_same_rows(bar_jobs.rollup_weekly_job(spark, sf_mid),
                     duckdb_frame(bar_jobs.WEEKLY_BARS_SQL, sf_mid))


def test_monthly_matches_sql(spark, sf_mid):
    assert_same_rows(bar_jobs.rollup_monthly_job(spark, sf_mid),
                     duckdb_frame(bar_jobs.MONTHLY_BARS_SQL, sf_mid))


def test_range_weekly_matches_sql(spark, sf_mid):
    assert_same_rows(bar_jobs.rollup_range_job(spark, sf_mid),
                     duckdb_frame(bar_jobs.RANGE_WEEKLY_BARS_SQL, sf_mid))


def test_friday_labels(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 5),), (dt.date(2024, 1, 6),)], "d date")
    got = [r[0] for r in df.select(week_end_friday("d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 1, 12)]


def test_results_ignore_partition_count(spark, sf_small):
    from marketframes.plans import series_jobs
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("2", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            weekly = bar_jobs.rollup_weekly_job(spark, sf_small).collect()
            filled = series_jobs.fill_interpolate_job(spark, sf_small).collect()
            results.append((sorted(map(tuple, weekly)), sorted(map(tuple, filled))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_history_audit_finds_gaps_and_closes_changed_back(spark):
    def day(number):
        return dt.date(2024, 1, number)
    nan = float("nan")
    rows = [("a", 2, 10.0), ("a", 3, 11.0), ("a", 3, 12.0), ("a", 3, 11.0), ("a", 5, 9.0), ("a", 5, None), ("a", 5, nan),
            ("b", 3, 1.0), ("b", 4, 1.0), ("b", 4, 1.0)]
    landed = spark.createDataFrame([(s, "hfq", day(d), c) for s, d, c in rows],
                                   "symbol string, adjust string, trade_date date, close double")
    assert sorted(map(tuple, audit_history(landed).collect())) == [
        ("a", "hfq", day(2), day(5), 3, 1, 1, day(3)), ("b", "hfq", day(3), day(4), 2, 0, 0, None)]
