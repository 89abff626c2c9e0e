"""Iterative graph algorithms on edge tables. Each iteration is checkpointed to shared scratch space."""

from collections import defaultdict

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, least, lit, max_by, struct

from weirline.folders import ManagedFolder, materialize, scratch
from weirline.operators.lookup import join_lookup
from weirline.session import get_shuffle_partitions

EDGES_PER_PARTITION = 100_000
SWEEPS = 3


class _IterationCheckpointer:
    """Checkpoints successive results, each derived from the previous one, and retains only the latest."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._newest: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = scratch(self._spark, "iteration")
        materialized = materialize(df, folder)
        if self._newest:
            self._newest.discard()
        self._newest = folder
        return materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that a ``(src, dst)`` edge links to another, with its ``component`` (the smallest member).

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), until only stars remain. Chains shrink geometrically, the number of edges never
    grows, and a high-degree node's neighbours are aggregated with min rather than collected.
    """
    checkpointer = _IterationCheckpointer(edges.sparkSession)
    links = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    while True:
        links = checkpointer.store(links.distinct())
        neighbours = links.selectExpr("stack(2, high, low, low, high) AS (node, other)")
        nodes = neighbours.groupBy("node").agg(
            least("node", F.min("other")).alias("smallest"), count("*").alias("degree")
        )
        if nodes.filter("smallest < node AND degree > 1").isEmpty():
            return links.selectExpr(
                "explode(array(high, low)) AS node", "low AS component"
            ).distinct()
        large_stars = join_lookup(
            links,
            nodes.selectExpr("node AS low", "smallest"),
            ["low"],
            spread_by=["high"],
        )
        links = checkpointer.store(
            large_stars.selectExpr("high", "smallest AS low").distinct()
        )
        min_neighbours = links.groupBy("high").agg(F.min("low").alias("lowest"))
        small_stars = join_lookup(links, min_neighbours, ["high"], spread_by=["low"])
        links = small_stars.selectExpr(
            "if(low = lowest, high, low) AS high", "lowest AS low"
        )


def bipartite_communities(edges: DataFrame, sweeps: int = SWEEPS) -> DataFrame:
    """Return each ``src`` with its community ``label`` (a ``dst`` id), given materialized ``(src, dst, weight)`` edges.

    Uses modularity-based label propagation (Barber, 2007). Every ``dst`` starts with its own label. The two sides
    then update alternately, each node taking the label whose edge weight most exceeds the expected weight.
    """
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    degrees = {
        side: materialize(edges.groupBy(side).agg(F.sum("weight").alias("degree")))
        for side in ("src", "dst")
    }
    labels = edges.selectExpr("dst", "dst AS label").distinct()
    checkpointers: dict[str, _IterationCheckpointer] = defaultdict(
        lambda: _IterationCheckpointer(edges.sparkSession)
    )
    for step in range(2 * sweeps - 1):
        side, other_side = ("dst", "src") if step % 2 else ("src", "dst")
        labelled_edges = join_lookup(edges, labels, [other_side], spread_by=[side])
        votes = checkpointers["votes"].store(
            labelled_edges.groupBy(side, "label").agg(F.sum("weight").alias("weight"))
        )
        label_shares = checkpointers["shares"].store(
            votes.groupBy("label").agg((F.sum("weight") / total_weight).alias("share"))
        )
        candidates = join_lookup(votes, label_shares, ["label"], spread_by=[side])
        candidates = join_lookup(candidates, degrees[side], [side], spread_by=["label"])
        best_label = max_by(
            "label", struct(expr("weight - degree * share"), "label")
        ).alias("label")
        labels = checkpointers["labels"].store(candidates.groupBy(side).agg(best_label))
    return labels


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    edges_per_lane: int = EDGES_PER_PARTITION,
) -> DataFrame:
    """Return each ``node`` and its weighted PageRank ``score`` over ``(src, dst, weight)``, initialized uniformly.

    Dangling nodes distribute their score over all nodes. The edges are partitioned once and persisted; only
    scores and their partial sums are shuffled. A high-degree node's edges are salted into buckets (``lane``) of
    about ``edges_per_lane`` edges, and its score is replicated to each bucket.
    """
    edges = materialize(edges.select("src", "dst", "weight"))
    nodes = materialize(
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (src, weight)")
        .groupBy("src")
        .agg(
            F.sum("weight").alias("outflow"),
            expr(f"count(weight) div {edges_per_lane} + 1").alias("lanes"),
        )
    )
    n_nodes, n_non_dangling = nodes.agg(count("*"), count("outflow")).first()
    scores = nodes.select(
        "src", "outflow", "lanes", lit(1 / max(n_nodes, 1)).alias("score")
    )
    if not n_nodes:
        return scores.select(col("src").alias("node"), "score")

    transitions = (
        join_lookup(edges, nodes, ["src"], spread_by=["dst"])
        .selectExpr(
            "src",
            "pmod(xxhash64(dst), lanes) AS lane",
            "dst",
            "weight / outflow AS share",
        )
        .repartition(get_shuffle_partitions(edges.sparkSession), "src", "lane")
        .sortWithinPartitions("src", "lane")
        .persist()
    )
    checkpointer = _IterationCheckpointer(edges.sparkSession)
    dangling_mass = 1 - n_non_dangling / n_nodes
    try:
        for _ in range(iterations):
            salted_scores = scores.selectExpr(
                "src", "score", "explode(sequence(0, lanes - 1)) AS lane"
            )
            contributions = transitions.join(salted_scores, ["src", "lane"]).selectExpr(
                "dst AS src", "score * share AS received"
            )
            base_score = (1 - damping + damping * dangling_mass) / n_nodes
            updated_scores = (
                contributions.unionByName(nodes, allowMissingColumns=True)
                .groupBy("src")
                .agg(
                    F.max("outflow").alias("outflow"),
                    F.max("lanes").alias("lanes"),
                    (expr("coalesce(sum(received), 0)") * damping + base_score).alias(
                        "score"
                    ),
                )
            )
            dangling_observation = Observation()
            scores = checkpointer.store(
                updated_scores.observe(
                    dangling_observation,
                    expr("sum(if(outflow IS NULL, score, 0)) AS score"),
                )
            )
            dangling_mass = dangling_observation.get["score"]
    finally:
        transitions.unpersist()
    return scores.select(col("src").alias("node"), "score")
