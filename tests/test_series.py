"""Series cleaning on hand-built series and against SQL over the landed tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marketframes.operators.series import (align_series, clip_outliers, combine_frames,
                                           combine_scaled, fill_backward, fill_forward, fill_gaps,
                                           fill_interpolate, mask_outliers, normalize_minmax,
                                           normalize_zscore)
from marketframes.plans import series_jobs
from oracle import assert_same_rows, duckdb_frame

GAPPY = [None, None, 1.0, None, None, None, 5.0, None, None]


def _series(spark, values, symbol="000001"):
    day = dt.date(2024, 1, 1)
    rows = [(symbol, day + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "symbol string, trade_date date, close double")


def _values(df, col="close"):
    return [None if r[col] is None else round(r[col], 9)
            for r in df.orderBy("symbol", "trade_date").collect()]


def test_forward_fill_with_and_without_limit(spark):
    s = _series(spark, GAPPY)
    assert _values(fill_forward(s, "close", limit=1)) == [None, None, 1, 1, None, None, 5, 5, None]
    assert _values(fill_forward(s, "close")) == [None, None, 1, 1, 1, 1, 5, 5, 5]


def test_backward_fill_with_and_without_limit(spark):
    s = _series(spark, GAPPY)
    assert _values(fill_backward(s, "close", limit=1)) == [None, 1, 1, None, None, 5, 5, None, None]
    assert _values(fill_backward(s, "close")) == [1, 1, 1, 5, 5, 5, 5, None, None]


def test_interpolation_and_its_limit(spark):
    s = _series(spark, GAPPY)
    assert _values(fill_interpolate(s, "close")) == [1, 1, 1, 2, 3, 4, 5, 5, 5]
    assert _values(fill_interpolate(s, "close", limit=1)) == [None, 1, 1, 2, None, 4, 5, 5, None]


def test_fill_keeps_keys_apart_and_all_null_series(spark):
    s = _series(spark, [None, 2.0, None]).unionByName(_series(spark, [None, None], "000002"))
    assert _values(fill_interpolate(s, "close")) == [2, 2, 2, None, None]
    assert _values(fill_forward(s, "close")) == [None, 2, 2, None, None]


def test_unknown_fill_method_and_bad_limit_raise(spark):
    s = _series(spark, GAPPY)
    with pytest.raises(ValueError):
        fill_gaps(s, "close", method="nearest")
    with pytest.raises(ValueError):
        fill_forward(s, "close", limit=0)


def test_clip_and_mask_against_brute_force(spark):
    values = [10.0] * 20 + [1000.0, None, -900.0]
    s = _series(spark, values)
    known = [v for v in values if v is not None]
    mean = sum(known) / len(known)
    sd = (sum((v - mean) ** 2 for v in known) / (len(known) - 1)) ** 0.5
    lo, hi = mean - 3 * sd, mean + 3 * sd
    clipped = [None if v is None else round(min(max(v, lo), hi), 9) for v in values]
    masked = [None if v is None or v < lo or v > hi else v for v in values]
    assert _values(clip_outliers(s, "close")) == clipped
    assert _values(mask_outliers(s, "close")) == masked


def test_single_value_is_left_alone(spark):
    s = _series(spark, [None, 7.0])
    assert _values(clip_outliers(s, "close")) == [None, 7.0]
    assert _values(mask_outliers(s, "close")) == [None, 7.0]
    assert _values(normalize_zscore(s, "close")) == [None, None]


def test_constant_series_scales_to_half_and_zero(spark):
    s = _series(spark, [4.0, None, 4.0])
    assert _values(normalize_minmax(s, "close")) == [0.5, 0.5, 0.5]
    assert _values(normalize_zscore(s, "close")) == [0.0, 0.0, 0.0]


def test_minmax_and_zscore_values(spark):
    s = _series(spark, [1.0, 3.0, None, 5.0])
    assert _values(normalize_minmax(s, "close")) == [0.0, 0.5, None, 1.0]
    assert _values(normalize_zscore(s, "close")) == [-1.0, 0.0, None, 1.0]


def test_combined_weights_fall_back_to_equal(spark):
    df = spark.createDataFrame(
        [("a", dt.date(2024, 1, 1), 1.0, 10.0), ("a", dt.date(2024, 1, 2), 3.0, 10.0),
         ("a", dt.date(2024, 1, 3), None, 20.0)],
        "symbol string, trade_date date, x double, y double")
    got = _values(combine_scaled(df, ["x", "y"], weights=[1.0]), "combined")
    assert got == [0.0, 0.5, None]
    got = _values(combine_scaled(df, ["x", "y"], weights=[2.0, 1.0]), "combined")
    assert got == [0.0, 2.0, None]


def test_frames_combine_on_shared_dates(spark):
    first = _series(spark, [100.0, 1.0, 3.0, 5.0])
    second = _series(spark, [0.0, 20.0, 10.0, 30.0, 90.0]).where("trade_date > '2024-01-01'")
    got = combine_frames([first, second.withColumnRenamed("close", "other")], weights=[1.0, 2.0])
    assert got.columns == ["symbol", "trade_date", "combined"]
    assert _values(got, "combined") == [1.0, 0.5, 3.0]
    with pytest.raises(ValueError):
        combine_frames([])


def test_align_keeps_shared_dates_only(spark):
    rows = [("a", dt.date(2024, 1, d), 1.0) for d in (1, 2, 3)] + \
           [("b", dt.date(2024, 1, d), 2.0) for d in (2, 3, 4)]
    df = spark.createDataFrame(rows, "index_code string, trade_date date, close double")
    got = sorted((r.index_code, r.trade_date.day) for r in align_series(df, "index_code").collect())
    assert got == [("a", 2), ("a", 3), ("b", 2), ("b", 3)]
    single = df.where("index_code = 'a'")
    assert align_series(single, "index_code").count() == 3


TWINS = [
    (series_jobs.fill_forward_job, series_jobs.FORWARD_FILLED_SQL),
    (series_jobs.fill_backward_job, series_jobs.BACKWARD_FILLED_SQL),
    (series_jobs.fill_interpolate_job, series_jobs.INTERPOLATED_SQL),
    (series_jobs.outliers_clip_job, series_jobs.CLIPPED_SQL),
    (series_jobs.outliers_mask_job, series_jobs.MASKED_SQL),
    (series_jobs.normalize_minmax_job, series_jobs.MINMAX_SQL),
    (series_jobs.normalize_zscore_job, series_jobs.ZSCORE_SQL),
    (series_jobs.combine_indicators_job, series_jobs.COMBINED_SQL),
    (series_jobs.cleaned_close_panel_job, series_jobs.CLEANED_PANEL_SQL),
    (series_jobs.align_series_job, series_jobs.ALIGNED_SQL),
]


@pytest.mark.parametrize("job,sql", TWINS, ids=[j.__name__ for j, _ in TWINS])
def test_series_jobs_match_sql(spark, sf_small, odd_dir, job, sql):
    for root in (sf_small, odd_dir):
        if root is None or not os.path.isdir(root):
            continue
        assert_same_rows(job(spark, root), duckdb_frame(sql, root), rel=1e-9, abs_=1e-9)
