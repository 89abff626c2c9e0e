"""Physical plan tests that catch scalability problems a correct result alone would not reveal."""

import re

import pytest

from weirline.plans.clicks import queries as clicks
from weirline.plans.fraud import queries as fraud
from weirline.plans.keywords import queries as keywords
from weirline.plans.markers import queries as markers
from weirline.plans.polls import queries as polls
from weirline.plans.spend import queries as spend
from weirline.plans.words import queries as words


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain_query(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize(
    "query",
    [
        fraud.fraud_alerts_backfill,
        fraud.fraud_alert_exposure,
        fraud.fraud_probe_runs,
        spend.spend_running_totals,
        clicks.user_sessions,
        markers.start_end_duration_backfill,
        markers.open_starts_peak,
        polls.poll_outages,
    ],
)
def test_ordered_queries_partition_by_slice_and_stay_in_jvm(
    plan_of, tiny_slices, query
):
    plan = plan_of(query)
    assert re.search(r"hashpartitioning\([^)]*(_slice|period)", plan)
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_keyword_watch_has_no_join_or_shuffle(plan_of):
    assert not re.search("Exchange|Join", plan_of(keywords.keyword_watch_backfill))


def test_late_transactions_are_detected_without_sorting(plan_of):
    plan = plan_of(spend.spend_late_transactions)
    assert "Sort" not in plan
    assert "IsNotNull(transaction_time)" in plan


@pytest.mark.parametrize(
    "query",
    [spend.spend_top_accounts, words.top_words_hourly, keywords.keyword_context_words],
)
def test_top_n_applies_partial_limit_before_shuffle(plan_of, query):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(query))


def test_poll_outages_prunes_body_column(plan_of):
    assert not re.search("ReadSchema.*body", plan_of(polls.poll_outages))


@pytest.mark.parametrize(
    "query",
    [
        spend.spend_segment_rollup,
        fraud.fraud_account_summary,
        fraud.approx_payment_quantiles,
    ],
)
def test_account_joins_do_not_force_broadcast(plan_of, no_broadcasts, query):
    assert "Broadcast" not in plan_of(query)
