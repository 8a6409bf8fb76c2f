"""Bar, listing, security master and merge jobs against their SQL statements."""

from __future__ import annotations

import os

import pytest

from marketframes.plans import bar_jobs, indicator_jobs, listing_jobs, master_jobs, merge_jobs
from oracle import assert_same_rows, duckdb_frame

TWINS = [
    (bar_jobs.latest_dates_job, bar_jobs.LATEST_DATES_SQL),
    (bar_jobs.resample_job, bar_jobs.RESAMPLED_WEEKS_SQL),
    (bar_jobs.scan_bars_job, bar_jobs.SCAN_BARS_SQL),
    (bar_jobs.scan_bars_multi_job, bar_jobs.SCAN_BARS_MULTI_SQL),
    (bar_jobs.scan_recent_bars_job, bar_jobs.RECENT_BARS_SQL),
    (bar_jobs.bar_metrics_job, bar_jobs.BAR_METRICS_SQL),
    (bar_jobs.drop_invalid_dates_job, bar_jobs.REAL_DATE_ROWS_SQL),
    (bar_jobs.tag_feed_job, bar_jobs.FEED_LABELS_SQL),
    (bar_jobs.is_period_end_job, bar_jobs.PERIOD_END_FLAGS_SQL),
    (bar_jobs.count_periods_job, bar_jobs.PERIOD_COUNTS_SQL),
    (bar_jobs.conform_types_job, bar_jobs.CONFORMED_ROWS_SQL),
    (listing_jobs.hot_stocks_job, listing_jobs.HOT_STOCKS_SQL),
    (listing_jobs.institution_behavior_job, listing_jobs.INSTITUTION_BEHAVIOR_SQL),
    (listing_jobs.active_branches_job, listing_jobs.ACTIVE_BRANCHES_SQL),
    (listing_jobs.post_listing_performance_job, listing_jobs.POST_LISTING_PERFORMANCE_SQL),
    (listing_jobs.stock_selection_job, listing_jobs.STOCK_SELECTION_SQL),
    (listing_jobs.listing_summary_job, listing_jobs.LISTING_SUMMARY_SQL),
    (listing_jobs.lookback_filter_job, listing_jobs.LOOKBACK_ROWS_SQL),
    (listing_jobs.month_key_job, listing_jobs.MONTH_KEYS_SQL),
    (listing_jobs.scan_seat_detail_job, listing_jobs.SEAT_DETAIL_SQL),
    (listing_jobs.hot_stocks_by_segment_job, listing_jobs.HOT_STOCKS_BY_SEGMENT_SQL),
    (indicator_jobs.ma_job, indicator_jobs.MA_SQL),
    (indicator_jobs.bollinger_bands_job, indicator_jobs.BOLLINGER_SQL),
    (indicator_jobs.obv_job, indicator_jobs.OBV_SQL),
    (indicator_jobs.ema_job, indicator_jobs.EMA_SQL),
    (indicator_jobs.rsi_job, indicator_jobs.RSI_SQL),
    (indicator_jobs.kdj_job, indicator_jobs.KDJ_SQL),
    (indicator_jobs.atr_job, indicator_jobs.ATR_SQL),
    (indicator_jobs.macd_job, indicator_jobs.MACD_SQL),
    (indicator_jobs.adx_job, indicator_jobs.ADX_SQL),
    (indicator_jobs.calculate_indicators_job, indicator_jobs.ALL_INDICATORS_SQL),
    (indicator_jobs.index_indicator_panel_job, indicator_jobs.INDEX_PANEL_SQL),
    (indicator_jobs.weekly_indicator_panel_job, indicator_jobs.WEEKLY_PANEL_SQL),
    (master_jobs.build_security_master_job, master_jobs.SECURITY_MASTER_SQL),
    (master_jobs.attach_industry_job, master_jobs.INDUSTRY_BY_SYMBOL_SQL),
    (master_jobs.attach_concepts_job, master_jobs.CONCEPTS_BY_SYMBOL_SQL),
    (master_jobs.top_boards_job, master_jobs.TOP_BOARDS_SQL),
    (master_jobs.classify_market_job, master_jobs.MARKET_BY_SYMBOL_SQL),
    (master_jobs.classify_size_job, master_jobs.SIZE_BY_SYMBOL_SQL),
    (master_jobs.attach_market_job, master_jobs.BARS_WITH_MARKET_SQL),
    (master_jobs.scan_universe_job, master_jobs.UNIVERSE_SQL),
    (merge_jobs.upsert_job, merge_jobs.UPSERT_SQL),
    (merge_jobs.upsert_selected_job, merge_jobs.UPSERT_SELECTED_SQL),
    (merge_jobs.insert_missing_job, merge_jobs.INSERT_MISSING_SQL),
    (merge_jobs.append_strict_job, merge_jobs.APPEND_STRICT_SQL),
    (merge_jobs.replace_range_job, merge_jobs.REPLACE_RANGE_SQL),
    (merge_jobs.write_partitioned_job, merge_jobs.PARTITIONED_BARS_SQL),
    (merge_jobs.stamp_audit_job, merge_jobs.AUDIT_STAMPS_SQL),
    (merge_jobs.incremental_delta_job, merge_jobs.INCREMENTAL_DELTA_SQL),
    (listing_jobs.branch_track_record_job, listing_jobs.BRANCH_TRACK_RECORD_SQL),
    (bar_jobs.bar_history_audit_job, bar_jobs.BAR_HISTORY_AUDIT_SQL),
    (listing_jobs.branch_partners_job, listing_jobs.BRANCH_PARTNERS_SQL),
    (bar_jobs.reconcile_period_bars_job, bar_jobs.PERIOD_PROBLEMS_SQL),
    (indicator_jobs.multi_timeframe_signal_job, indicator_jobs.TIMEFRAME_SIGNAL_SQL),
    (merge_jobs.load_report_job, merge_jobs.LOAD_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", TWINS, ids=[j.__name__ for j, _ in TWINS])
def test_job_matches_sql(spark, sf_small, odd_dir, job, sql):
    for root in (sf_small, odd_dir):
        if root is None or not os.path.isdir(root):
            continue
        assert_same_rows(job(spark, root), duckdb_frame(sql, root))


def test_scans_come_back_in_order(spark, sf_small):
    dates = [r.trade_date for r in bar_jobs.scan_bars_job(spark, sf_small).collect()]
    assert dates == sorted(dates) and len(dates) > 0
    ranks = [r.seat_rank for r in listing_jobs.scan_seat_detail_job(spark, sf_small).collect()]
    assert ranks == sorted(ranks) and len(ranks) > 0
    top = [r.listings for r in listing_jobs.hot_stocks_job(spark, sf_small, days=3650).collect()]
    assert top == sorted(top, reverse=True)
