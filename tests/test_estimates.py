"""Validate sketches against exact results, and ML models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, timestamp_add

from tests.models import reference_page_rank
from tests.support import at, row_multiset, create_df, fetch_sql_rows, make_feed_rows
from weirline.functions.time import timestamp_literal
from weirline.plans.clicks import queries as clicks
from weirline.plans.clicks.models import forecast_volume, recommend_articles
from weirline.plans.clicks.reports import estimate_readers, build_reader_sketches
from weirline.plans.clicks.sql import CLICKS_CTE, MOVES_CTE
from weirline.plans.fraud import queries as fraud
from weirline.plans.fraud.model import score_latest_payments
from weirline.plans.markers.queries import approx_duration_quantiles
from weirline.plans.markers.sql import MARKERS_CTE
from weirline.plans.spend.clusters import cluster_accounts
from weirline.plans.spend.queries import account_spend_clusters
from weirline.plans.words.queries import approx_heavy_words
from weirline.plans.words.reports import find_heavy_hitters
from weirline.plans.words.sql import WORDS_EXPR

DAY = 86400
CLICK_SCHEMA = "seq BIGINT, ts TIMESTAMP_NTZ, user_id STRING, article_id STRING"
LATEST_DAY_SQL = "(SELECT max(ts)::DATE FROM clicks)"


@pytest.fixture(params=["data_dir", "awkward_dir"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def assert_distinct_counts_close(result_df, exact_rows: list[tuple]) -> None:
    estimates = {tuple(row[:-1]): row[-1] for row in result_df.collect()}
    assert len(estimates) == len(exact_rows)
    for *group, user_count in exact_rows:
        assert abs(estimates[tuple(group)] - user_count) <= max(0.05 * user_count, 2)


def assert_within_rank_error(
    value, sorted_values: list, quantile: float, rank_error: float
) -> None:
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    tolerance = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(sorted_values) <= max_rank + tolerance


def test_approx_article_readers_within_tolerance(spark, tables):
    exact_sql = f"""WITH {CLICKS_CTE} SELECT article_id, ts::DATE AS day, count(*), count(DISTINCT user_id)
                FROM clicks WHERE user_id <> '' GROUP BY article_id, ROLLUP (day)"""
    assert_distinct_counts_close(
        clicks.approx_article_readers(spark, tables), fetch_sql_rows(tables, exact_sql)
    )


def test_reader_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    ts = timestamp_add("DAY", col("id") % 2, timestamp_literal(at(0))).alias("ts")
    id_cols = expr("string(id div 2) AS user_id"), lit("a").alias("article_id")
    sketches_df = build_reader_sketches(spark.range(600_000).select(ts, *id_cols))
    assert sketches_df.agg(F.max(length("sketch"))).first()[0] < 20_000
    assert all(
        abs(row.readers - 300_000) < 15_000
        for row in estimate_readers(sketches_df).collect()
    )


def test_approx_active_users_within_tolerance(spark, tables):
    exact_sql = f"""WITH {CLICKS_CTE} SELECT date_trunc('hour', ts), count(*), count(DISTINCT user_id)
                FROM clicks WHERE user_id <> '' GROUP BY ALL"""
    assert_distinct_counts_close(
        clicks.approx_active_users_stream(spark, tables),
        fetch_sql_rows(tables, exact_sql),
    )


def test_approx_heavy_words_within_tolerance(spark, tables):
    exact_sql = f"""SELECT day, word, count(*), sum(count(*)) OVER (PARTITION BY day)
                FROM (SELECT ts::DATE AS day, unnest({WORDS_EXPR}) AS word FROM text_lines) GROUP BY day, word"""
    counts = {
        (day, word): (count, total)
        for day, word, count, total in fetch_sql_rows(tables, exact_sql)
    }
    reported = approx_heavy_words(spark, tables).collect()
    assert {(row.day, row.word) for row in reported} >= {
        key for key, (n, total) in counts.items() if n > total / 500
    }
    for day, word, estimate, total_words in reported:
        count, total = counts[day, word]
        assert total_words == total
        assert abs(estimate - count) <= total / 1000 <= count


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    word_expr = "CASE WHEN id % 490 = 0 THEN 'heavy名' WHEN id % 1010 = 1 THEN 'light' ELSE concat('é', id) END AS value"
    lines_df = spark.range(980_000).select(
        timestamp_literal(at(0)).alias("ts"), expr(word_expr)
    )
    ((_, word, estimate, total),) = find_heavy_hitters(lines_df).collect()
    assert (word, total) == ("heavy名", 980_000)
    assert abs(estimate - 2000) <= total / 1000


def test_payment_quantiles_within_rank_error(spark, tables):
    exact_sql = """SELECT segment, list(amount ORDER BY amount) FROM (SELECT DISTINCT * FROM card_payments)
               LEFT JOIN accounts USING (account_id) WHERE isfinite(amount) GROUP BY ALL"""
    amounts = dict(fetch_sql_rows(tables, exact_sql))
    rows = fraud.approx_payment_quantiles(spark, tables).collect()
    expected = [
        (segment, quantile, len(amounts[segment]))
        for segment in amounts
        for quantile in (0.01, 0.05, 0.5, 0.95, 0.99)
    ]
    assert row_multiset(row[:3] for row in rows) == row_multiset(expected)
    for row in rows:
        assert_within_rank_error(row.amount, amounts[row.segment], row.quantile, 0.002)


def test_duration_quantiles_within_rank_error(spark, tables):
    exact_sql = f"WITH {MARKERS_CTE} SELECT key, list(duration_ms ORDER BY duration_ms) FROM pairs GROUP BY ALL"
    durations = dict(fetch_sql_rows(tables, exact_sql))
    rows = approx_duration_quantiles(spark, tables).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (key, len(values)) for key, values in durations.items()
    )
    for key, _, *estimates in rows:
        assert estimates == sorted(estimates)
        for estimate, quantile in zip(estimates, (0.5, 0.95, 0.99)):
            assert_within_rank_error(estimate, durations[key], quantile, 0.005)


def test_article_rank_matches_reference(spark, data_dir):
    edges = fetch_sql_rows(
        data_dir,
        f"WITH {MOVES_CTE} SELECT from_article, to_article, count(*) FROM moves GROUP BY ALL",
    )
    assert dict(clicks.article_rank(spark, data_dir).collect()) == pytest.approx(
        reference_page_rank(edges, 20), rel=1e-9
    )


def test_forecast_outperforms_mean_baseline(spark, data_dir):
    hourly_sql = f"WITH {CLICKS_CTE} SELECT date_trunc('hour', ts), count(*) FROM clicks GROUP BY ALL"
    counts = dict(fetch_sql_rows(data_dir, hourly_sql))
    rows = sorted(clicks.click_volume_forecast(spark, data_dir).collect())
    hours = [max(counts).replace(hour=hour) for hour in range(24)]
    assert [row[:2] for row in rows] == [(hour, counts.get(hour, 0)) for hour in hours]
    training_hours = 24 * (hours[0].date() - min(counts).date()).days
    baseline = (
        sum(count for hour, count in counts.items() if hour < hours[0]) / training_hours
    )
    assert sum(abs(row.forecast - row.actual) for row in rows) < sum(
        abs(baseline - row.actual) for row in rows
    )


def test_forecast_excludes_latest_day_from_training(spark):
    forecast_df = forecast_volume(
        create_df(spark, make_feed_rows((0, "u", "a")), CLICK_SCHEMA)
    )
    assert row_multiset(forecast_df, "actual", "forecast") == row_multiset(
        [(1, 0.0)] + [(0, 0.0)] * 23
    )


def test_recommendations_are_unread_and_double_popularity_baseline_hits(
    spark, data_dir
):
    pairs_sql = f"WITH {CLICKS_CTE} SELECT DISTINCT user_id, article_id FROM clicks WHERE user_id <> '' AND ts"
    history, held_out = (
        set(fetch_sql_rows(data_dir, f"{pairs_sql} {op} {LATEST_DAY_SQL}"))
        for op in ("<", ">=")
    )
    reader_counts = Counter(article for _, article in history)
    users = {user for user, _ in history}
    ranked_articles = sorted(
        reader_counts, key=lambda article: (-reader_counts[article], article)
    )
    baseline = {
        pair
        for user in users
        for pair in [(user, a) for a in ranked_articles if (user, a) not in history][:5]
    }

    rows = clicks.article_recommendations(spark, data_dir).collect()
    recommended = {(row.user_id, row.article_id) for row in rows}
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (user, rank) for user in users for rank in range(1, 6)
    )
    assert len(recommended - history) == len(rows)
    assert {article for _, article in recommended} <= set(reader_counts)
    assert len(recommended & held_out) > 2 * len(baseline & held_out)


def test_recommends_within_group_across_many_disjoint_reader_groups(spark):
    combinations = [
        (group, reader, article)
        for group in range(100)
        for reader in range(8)
        for article in range(8)
    ]
    reads = [
        (0, f"u{group}-{reader}", f"a{group}-{article}")
        for group, reader, article in combinations
        if reader != article
    ]
    top_recommendations = recommend_articles(
        create_df(spark, make_feed_rows(*reads), CLICK_SCHEMA), count=1
    ).collect()
    assert [row.article_id[1:] == row.user_id[1:] for row in top_recommendations] == [
        True
    ] * 800


def test_returns_fewer_recommendations_only_when_unread_articles_are_exhausted(spark):
    articles = [f"a{index:04}" for index in range(5000)]
    reads = {
        "all": articles,
        "nearly": articles[:-2],
        "one": articles[:1],
        "": ["unseen"],
    }
    history_df = create_df(
        spark,
        make_feed_rows(
            *((0, user, article) for user in reads for article in reads[user])
        ),
        CLICK_SCHEMA,
    )
    expected = [("nearly", article) for article in articles[-2:]] + [
        ("one", article) for article in articles[1:6]
    ]
    assert row_multiset(
        recommend_articles(history_df), "user_id", "article_id"
    ) == row_multiset(expected)


def test_clusters_converge_with_correct_centroid_distances(spark, data_dir):
    hours_sql = """SELECT account_id, list(hour(transaction_time)) FROM spend_transactions
               WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
    hours_by_account = dict(fetch_sql_rows(data_dir, hours_sql))
    rows = account_spend_clusters(spark, data_dir).collect()
    assert row_multiset(row[:2] for row in rows) == row_multiset(
        (account, len(hours)) for account, hours in hours_by_account.items()
    )
    profiles = np.array(
        [
            np.bincount(hours_by_account[row.account_id], minlength=24)
            / row.transactions
            for row in rows
        ]
    )
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row.distance for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95


@pytest.mark.parametrize("hours", [[3], [3, 3, 4], [3] * 300 + [4, 5, 6]])
def test_cluster_count_matches_distinct_profiles_up_to_four(spark, hours):
    rows = make_feed_rows(
        *(
            (0, account, None, at(3600 * hour))
            for account, hour in enumerate(hours)
            for _ in range(10)
        )
    )
    result = cluster_accounts(create_df(spark, rows, "spend_transactions")).collect()
    assert len({row.cluster for row in result}) == len(set(hours))
    assert [row.distance for row in result] == [0] * len(hours)


def test_fraud_scores_meet_auc_threshold_on_held_out_data(spark, data_dir):
    held_out_sql = "SELECT DISTINCT seq FROM card_payments WHERE ts::DATE >= (SELECT max(ts)::DATE - 1 FROM card_payments)"
    rows = fraud.fraud_score_model(spark, data_dir).collect()
    assert row_multiset(row[:1] for row in rows) == row_multiset(
        fetch_sql_rows(data_dir, held_out_sql)
    )
    assert all(0 <= row.score <= 1 for row in rows)
    fraud_scores, non_fraud_scores = (
        np.array([row.score for row in rows if row.verdict is label])
        for label in (True, False)
    )
    assert (np.sign(fraud_scores[:, None] - non_fraud_scores).mean() + 1) / 2 >= 0.9


@pytest.mark.parametrize(
    ("earlier_verdict", "score"), [(None, 0.5), (False, 0.0), (True, 1.0)]
)
def test_fraud_model_trains_only_on_earlier_labels(
    spark, tmp_path, earlier_verdict, score
):
    payments_df = create_df(
        spark,
        make_feed_rows((0, 1, 5.0), (DAY, 1, None), (2 * DAY, 1, float("nan"))),
        "card_payments",
    )
    labels_df = create_df(
        spark,
        [(1, at(0), earlier_verdict), (2, at(0), True), (3, at(0), False)],
        "payment_labels",
    )
    scored_df = score_latest_payments(payments_df, labels_df, str(tmp_path / "model"))
    assert row_multiset(scored_df, "seq", "verdict", "score") == row_multiset(
        [(2, True, score), (3, False, score)]
    )
