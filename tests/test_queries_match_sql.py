"""Every query with an exact result against its statement in plain SQL."""

import pytest
from pyspark.sql.functions import floor, rand

from tests.support import assert_matches_sql
from weirline.plans.clicks import queries as clicks
from weirline.plans.clicks import sql as clicks_sql
from weirline.plans.feeds import queries as feeds
from weirline.plans.feeds import sql as feeds_sql
from weirline.plans.fraud import queries as fraud
from weirline.plans.fraud import sql as fraud_sql
from weirline.plans.keywords import queries as keywords
from weirline.plans.keywords import sql as keywords_sql
from weirline.plans.markers import queries as markers
from weirline.plans.markers import sql as markers_sql
from weirline.plans.polls import queries as polls
from weirline.plans.polls import sql as polls_sql
from weirline.plans.spend import queries as spend
from weirline.plans.spend import sql as spend_sql
from weirline.plans.words import queries as words
from weirline.plans.words import sql as words_sql
from weirline.sources import replay

SQL_BY_QUERY = {
    spend.spend_report_job: spend_sql.CLOSED_HOURS_FROM_POLLS,
    spend.spend_report_updating: spend_sql.HOURLY_SPEND,
    spend.segment_spend_stream: spend_sql.SEGMENT_SPEND,
    spend.account_running_total_stream: spend_sql.ACCOUNT_TOTALS,
    spend.spend_report_backfill: spend_sql.ALL_HOURS_FROM_POLLS,
    spend.spend_report_daily_merge: spend_sql.MERGED_LOADS,
    spend.declared_tables_sql: spend_sql.SPEND_OF_ALL_ACCOUNTS,
    spend.spend_report_sql_stream: spend_sql.CLOSED_HOURS,
    spend.spend_late_transactions: spend_sql.LATE_TRANSACTIONS,
    spend.spend_report_corrections: spend_sql.CORRECTIONS,
    spend.spend_tolerance_sweep: spend_sql.TOLERANCE_SWEEP,
    spend.spend_running_totals: spend_sql.RUNNING_TOTALS,
    spend.spend_top_accounts: spend_sql.TOP_ACCOUNTS,
    spend.spend_segment_rollup: spend_sql.SEGMENT_ROLLUP,
    spend.spend_spikes: spend_sql.SPIKES,
    fraud.fraud_alert_job: fraud_sql.ALERTS,
    fraud.fraud_alerts_within_minute: fraud_sql.ALERTS_WITHIN_A_MINUTE,
    fraud.fraud_notifications_stream: fraud_sql.NOTIFICATIONS,
    fraud.alerted_account_spend_stream: fraud_sql.SPEND_AFTER_ALERTS,
    fraud.payments_landing_stream: fraud_sql.VALID_PAYMENTS,
    fraud.fraud_alerts_backfill: fraud_sql.ALERT_HISTORY,
    fraud.fraud_account_summary: fraud_sql.ACCOUNT_SUMMARY,
    fraud.fraud_rule_backtest: fraud_sql.BACKTEST,
    fraud.fraud_alert_exposure: fraud_sql.ALERT_EXPOSURE,
    fraud.fraud_probe_runs: fraud_sql.PROBE_RUNS,
    fraud.fraud_rings: fraud_sql.FRAUD_RINGS,
    clicks.click_metrics_job: clicks_sql.WINDOW_METRICS,
    clicks.click_sessions_stream: clicks_sql.BURSTS_BY_SCOPE,
    clicks.top_articles_stream: clicks_sql.LEADERBOARD,
    clicks.click_metrics_backfill: clicks_sql.WINDOW_METRICS,
    clicks.click_ingest: clicks_sql.LINE_OUTCOMES,
    clicks.article_sessions: clicks_sql.ARTICLE_SESSIONS,
    clicks.site_sessions: clicks_sql.SITE_SESSIONS,
    clicks.user_sessions: clicks_sql.USER_SESSIONS,
    clicks.article_traffic_rollup: clicks_sql.TRAFFIC_ROLLUP,
    clicks.click_flood_users: clicks_sql.FLOOD_USERS,
    clicks.article_transitions: clicks_sql.TRANSITIONS,
    clicks.reader_retention: clicks_sql.RETENTION,
    words.word_count_job: words_sql.WINDOW_COUNTS,
    words.word_count_recoverable_job: words_sql.CLEAN_WINDOW_COUNTS,
    words.word_totals_stream: words_sql.WORD_TOTALS,
    words.word_count_backfill: words_sql.WINDOW_COUNTS,
    words.forbidden_token_gate: words_sql.OFFENDING_LINES,
    words.top_words_hourly: words_sql.TOP_WORDS,
    words.trending_words: words_sql.TRENDING_WORDS,
    keywords.keyword_watch_job: keywords_sql.MESSAGES,
    keywords.keyword_watch_backfill: keywords_sql.MATCHED_LINES,
    keywords.keyword_watch_custom_rule: keywords_sql.WHOLE_WORD_HITS,
    keywords.keyword_hit_rates: keywords_sql.HIT_RATES,
    keywords.keyword_context_words: keywords_sql.CONTEXT_WORDS,
    keywords.keyword_history_scan: keywords_sql.HISTORY_SCAN,
    markers.start_end_duration_job: markers_sql.DURATIONS,
    markers.start_end_duration_expiring: markers_sql.DURATIONS_WITHIN_LIMIT,
    markers.start_timeouts_stream: markers_sql.TIMEOUTS,
    markers.start_end_duration_backfill: markers_sql.PAIRS,
    markers.marker_audit: markers_sql.UNPAIRED_LINES,
    markers.duration_hourly_stats: markers_sql.HOURLY_STATS,
    markers.open_starts_peak: markers_sql.OPEN_TASKS,
    polls.poll_changes_stream: polls_sql.CHANGED_RESPONSES,
    polls.poll_decode_quarantine: polls_sql.STRICT_OUTCOMES,
    polls.poll_feed_health: polls_sql.FEED_HEALTH,
    polls.poll_outages: polls_sql.OUTAGES,
    polls.poll_schema_drift: polls_sql.SCHEMA_DRIFT,
    feeds.running_total_job: feeds_sql.DOUBLED_RUNNING_TOTAL,
    feeds.feed_silences: feeds_sql.FEED_GAPS,
}

# The live jobs whose results do not depend on the order of their feed, and those that rely on it.
ORDER_INDEPENDENT_QUERIES = [
    spend.spend_report_updating,
    spend.segment_spend_stream,
    fraud.payments_landing_stream,
    clicks.click_metrics_job,
    clicks.top_articles_stream,
    words.word_count_job,
    words.word_count_recoverable_job,
    words.word_totals_stream,
]
ORDER_DEPENDENT_QUERIES = [
    spend.spend_report_job,
    spend.account_running_total_stream,
    fraud.fraud_alert_job,
    fraud.fraud_alerts_within_minute,
    fraud.fraud_notifications_stream,
    fraud.alerted_account_spend_stream,
    clicks.click_sessions_stream,
    keywords.keyword_watch_job,
    markers.start_end_duration_expiring,
    markers.start_timeouts_stream,
    polls.poll_changes_stream,
    feeds.running_total_job,
]

parametrize_queries = pytest.mark.parametrize(
    "query", SQL_BY_QUERY, ids=lambda query: query.__name__
)


@parametrize_queries
def test_on_the_sample_tables(spark, data_dir, query):
    assert assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query]) > 0


@parametrize_queries
def test_on_awkward_tables_planned_like_large_ones(
    spark, awkward_dir, tiny_slices, no_broadcasts, query
):
    assert (
        assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])
        > 0
    )


@pytest.mark.parametrize(
    "query", ORDER_DEPENDENT_QUERIES, ids=lambda query: query.__name__
)
@pytest.mark.parametrize("deliveries", [1, 7])
def test_with_other_cuts_between_batches(
    spark, awkward_dir, monkeypatch, query, deliveries
):
    monkeypatch.setattr(replay, "MIN_DELIVERIES", deliveries)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])


@pytest.mark.parametrize(
    "query", ORDER_INDEPENDENT_QUERIES, ids=lambda query: query.__name__
)
def test_with_rows_dealt_to_batches_at_random(spark, awkward_dir, monkeypatch, query):
    def at_random(table, clock, deliveries):
        return table.withColumn("delivery", floor(rand(1) * deliveries))

    monkeypatch.setattr(replay, "_by_quantile", at_random)
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])
