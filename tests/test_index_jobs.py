"""Index and industry loads, names and unions against SQL and small cases."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketframes.plans import index_jobs
from oracle import assert_same_rows, duckdb_frame


def test_union_fills_missing_columns_with_null(spark):
    a = spark.createDataFrame([("000300", 1.0)], "index_code string, close double")
    b = spark.createDataFrame([("banks", "qfq", 2.0)], "industry string, adjust string, close double")
    rows = sorted(index_jobs.union_feeds([(a, "index_code"), (b, "industry")]).collect(),
                  key=lambda r: r.entity)
    assert [(r.entity, r.adjust, r.close) for r in rows] == [("000300", None, 1.0),
                                                             ("banks", "qfq", 2.0)]


def test_later_catalog_entry_wins_and_unknown_codes_are_named(spark):
    catalog = spark.createDataFrame([("000001", "old name", 1), ("000001", "new name", 7),
                                     ("399001", "component", 3)],
                                    "index_code string, index_name string, list_pos long")
    bars = spark.createDataFrame([("000001", dt.date(2024, 1, 2)), ("999999", dt.date(2024, 1, 2))],
                                 "index_code string, trade_date date")
    got = {r.index_code: r.index_name
           for r in index_jobs.attach_index_name(bars, catalog).collect()}
    assert got == {"000001": "new name", "999999": "unknown index"}


def test_index_load_is_idempotent(spark, sf_small, tmp_path):
    target = str(tmp_path / "index-bars")
    first = sorted(map(tuple, index_jobs.load_index_bars_job(spark, sf_small, target).collect()))
    again = sorted(map(tuple, index_jobs.load_index_bars_job(spark, sf_small, target).collect()))
    assert first == again and len(first) > 0


TWINS = [
    (index_jobs.union_feeds_job, index_jobs.UNION_FEEDS_SQL),
    (index_jobs.attach_index_name_job, index_jobs.INDEX_NAMES_SQL),
    (index_jobs.load_index_bars_job, index_jobs.INDEX_BARS_SQL),
    (index_jobs.load_industry_bars_job, index_jobs.INDUSTRY_BARS_SQL),
    (index_jobs.load_industry_flow_job, index_jobs.INDUSTRY_FLOW_SQL),
    (index_jobs.board_flow_leaders_job, index_jobs.BOARD_FLOW_LEADERS_SQL),
]


@pytest.mark.parametrize("job,sql", TWINS, ids=[j.__name__ for j, _ in TWINS])
def test_index_jobs_match_sql(spark, sf_small, odd_dir, job, sql):
    for root in (sf_small, odd_dir):
        if root is None or not os.path.isdir(root):
            continue
        assert_same_rows(job(spark, root), duckdb_frame(sql, root))
