"""Simple, unoptimized reference implementations of computations that cannot be expressed in SQL."""

from collections import Counter
from collections.abc import Sequence


def reference_page_rank(edges: Sequence[tuple], iterations: int) -> dict:
    """Compute weighted PageRank over ``(source, target, weight)``, redistributing dangling node scores uniformly."""
    nodes = {node for source, target, _ in edges for node in (source, target)}
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contribution
            for node, contribution in contributions.items()
        }
    return scores
