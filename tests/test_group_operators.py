"""Compare lookup, ranking, graph and substring search operators with brute-force results."""

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.models import reference_page_rank
from tests.support import row_multiset, create_df
from weirline.operators.graph import connected_components, page_rank
from weirline.operators.lookup import join_lookup
from weirline.operators.ranking import compute_exact_percentiles, top_n_per_group
from weirline.operators.substrings import summarize_matches
from weirline.session import default_settings


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_plain_join_and_distributes_skewed_key(
    spark, no_broadcasts, how
):
    skewed_df = spark.range(900_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 5000 END AS key"
    )
    lookup_df = spark.range(4000).selectExpr("id AS key", "-id AS found")
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"], how, spread_by=["id"])
        assert joined_df.exceptAll(skewed_df.join(lookup_df, "key", how)).isEmpty()
        assert joined_df.count() == skewed_df.join(lookup_df, "key", how).count()
        skewed_key_counts = [
            count
            for _, count in joined_df.groupBy(spark_partition_id())
            .agg(expr("count_if(key = 7)"))
            .collect()
        ]
    assert max(skewed_key_counts) < sum(skewed_key_counts) / 2


@pytest.mark.parametrize("count", [3, 1500])
def test_top_n_per_group(spark, count):
    top_df = top_n_per_group(
        spark.range(6000).selectExpr("id", "id % 2 AS key"),
        ["key"],
        [desc("id")],
        count,
    )
    expected = [
        (6000 + key - 2 * rank, key, rank)
        for key in (0, 1)
        for rank in range(1, count + 1)
    ]
    assert row_multiset(top_df) == row_multiset(expected)


def test_exact_percentiles(spark, tiny_slices):
    rng = Random(1)
    groups = {"one": [5], None: list(range(100)), "ties": rng.choices(range(9), k=57)}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percents = {"p7": 7, "p50": 50, "p95": 95, "top": 100}

    def reference_percentile(values: list[int], percent: int) -> int:
        return min(
            bound
            for bound in values
            if 100 * sum(value <= bound for value in values) >= percent * len(values)
        )

    result_df = compute_exact_percentiles(
        create_df(spark, rows, "key STRING, value BIGINT"), ["key"], "value", percents
    )
    assert row_multiset(result_df) == row_multiset(
        (
            key,
            len(values),
            sum(values) / len(values),
            *(reference_percentile(values, percent) for percent in percents.values()),
        )
        for key, values in groups.items()
    )


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = Random(2).sample(range(300), 300)
    star = range(1000, 1050)
    cycle = [-3, -1, -2]
    edges = [
        *pairwise(chain),
        *((1049, node) for node in star),
        *pairwise(cycle * 2),
        (5000, 5000),
    ]
    result_df = connected_components(create_df(spark, edges, "src BIGINT, dst BIGINT"))
    assert row_multiset(result_df) == row_multiset(
        (node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes
    )


def test_page_rank_with_salted_hub_and_dangling_nodes(spark):
    edges = [("hub", f"n{index}", index + 1) for index in range(12)]
    edges += [("n0", "hub", 2), ("n0", "n1", 1), ("in", "n0", 1)]
    scores_df = page_rank(
        create_df(spark, edges, "src STRING, dst STRING, weight BIGINT"),
        iterations=4,
        edges_per_lane=3,
    )
    assert dict(scores_df.collect()) == pytest.approx(
        reference_page_rank(edges, 4), rel=1e-12
    )


def test_graph_operators_handle_empty_input(spark):
    edges_df = create_df(spark, [], "src BIGINT, dst BIGINT, weight BIGINT")
    assert connected_components(edges_df).isEmpty()
    assert page_rank(edges_df).isEmpty()


@pytest.mark.parametrize("max_pattern_bytes", [1 << 20, 12])
def test_substring_search_with_single_and_multiple_shards(spark, max_pattern_bytes):
    rng = Random(3)
    texts = [
        "".join(rng.choices("ab.😀é\0", k=rng.randrange(9))) for _ in range(200)
    ] + ["x" * 50_000 + "aba"]
    patterns = ["", "a", "aa", "aba", "ba", ".", "😀", "é😀", "\0a", "never"]
    matches_df = summarize_matches(
        create_df(spark, zip([*texts, None]), "text STRING"),
        "text",
        create_df(spark, zip([*patterns, "a", None]), "pattern STRING"),
        F.count("*").alias("rows"),
        max_pattern_bytes=max_pattern_bytes,
    )
    assert row_multiset(matches_df) == row_multiset(
        Counter(
            pattern for text in texts for pattern in patterns if pattern in text
        ).items()
    )
