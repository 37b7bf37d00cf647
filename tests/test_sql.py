"""Queries against their reference SQL in DuckDB over the same Parquet tables."""

import pytest

from marketlake.plans import accounts, backfill, candles, feed, history, programs, universe

from sql_compare import compare

CASES = [
    (history.response_scan_job, history.RESPONSE_SCAN_SQL),
    (history.response_triage_job, history.RESPONSE_TRIAGE_SQL),
    (history.candle_decode_job, history.CANDLE_DECODE_SQL),
    (history.epoch_to_ist_job, history.EPOCH_TO_IST_SQL),
    (history.error_catalogue_job, history.ERROR_CATALOGUE_SQL),
    (history.failed_chunk_errors_job, history.FAILED_CHUNK_ERRORS_SQL),
    (history.chunk_outcome_job, history.CHUNK_OUTCOME_SQL),
    (history.retry_plan_job, history.RETRY_PLAN_SQL),
    (programs.failed_chunks_job, programs.FAILED_CHUNKS_SQL),
    (candles.candle_upsert_job, candles.CANDLE_UPSERT_SQL),
    (candles.daily_bars_after_upsert_job, candles.DAILY_BARS_AFTER_UPSERT_SQL),
    (candles.candle_resample_job, candles.CANDLE_RESAMPLE_SQL),
    (candles.candle_resample_15min_job, candles.CANDLE_RESAMPLE_15MIN_SQL),
    (candles.ordered_series_job, candles.ORDERED_SERIES_SQL),
    (candles.history_range_job, candles.HISTORY_RANGE_SQL),
    (backfill.candle_coverage_job, backfill.CANDLE_COVERAGE_SQL),
    (backfill.chunk_plan_dates_job, backfill.CHUNK_PLAN_DATES_SQL),
    (accounts.account_event_route_job, accounts.ACCOUNT_EVENT_ROUTE_SQL),
    (accounts.order_status_job, accounts.ORDER_STATUS_SQL),
    (universe.master_json_repair_job, universe.MASTER_JSON_REPAIR_SQL),
    (universe.master_scan_job, universe.MASTER_SCAN_SQL),
    (universe.universe_filter_job, universe.UNIVERSE_FILTER_SQL),
    (universe.subscription_list_job, universe.SUBSCRIPTION_LIST_SQL),
    (universe.recorder_universe_job, universe.RECORDER_UNIVERSE_SQL),
    (universe.option_universe_sorted_job, universe.OPTION_UNIVERSE_SORTED_SQL),
    (universe.universe_summary_job, universe.UNIVERSE_SUMMARY_SQL),
    (universe.option_symbol_decode_fixed_job, universe.OPTION_SYMBOL_DECODE_FIXED_SQL),
    (universe.option_symbol_decode_job, universe.OPTION_SYMBOL_DECODE_SQL),
    (universe.storage_names_job, universe.STORAGE_NAMES_SQL),
    (universe.storage_name_collisions_job, universe.STORAGE_NAME_COLLISIONS_SQL),
    (feed.message_route_job, feed.MESSAGE_ROUTE_SQL),
    (feed.field_completeness_job, feed.FIELD_COMPLETENESS_SQL),
    (feed.tick_project_job, feed.TICK_PROJECT_SQL),
    (feed.lite_ticks_job, feed.LITE_TICKS_SQL),
    (feed.threshold_unsubscribe_job, feed.THRESHOLD_UNSUBSCRIBE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    only_spark, only_duck = compare(job(spark, sf001), sf001, sql)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])


@pytest.mark.parametrize("job,sql", [c for c in CASES if c[0] in (
    history.response_triage_job, candles.daily_bars_after_upsert_job, universe.master_scan_job,
    feed.tick_project_job, accounts.order_status_job)], ids=lambda c: getattr(c, "__name__", "sql"))
def test_odd_rows_match_reference_sql(spark, odd, job, sql):
    only_spark, only_duck = compare(job(spark, odd), odd, sql)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
