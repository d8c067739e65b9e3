"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.operators.scratch import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the ``component`` of every ``node`` in a two-column edge list.

    Each iteration maps every node to whichever of itself and its neighbours has the smallest
    hash. In expectation the graph shrinks by a constant factor per iteration, so even a long chain
    takes a logarithmic number of iterations. Each component is identified by one of its nodes.
    """
    edges = edges.toDF("one", "other")
    mappings = []
    for iteration in count():
        mapping = scratch.keep(_choose_representatives(edges, seed=iteration))
        mappings.append(mapping)
        edges, metrics = scratch.keep_measured(
            _contract_edges(edges, mapping), edges=F.count("*")
        )
        if not metrics["edges"]:
            break

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("leader", "component"), "leader", "left"
        ).select("node", F.coalesce("component", "leader").alias("component"))
    return components


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidate = (
        f"if(xxhash64({seed}, one) < xxhash64({seed}, other), one, other) AS candidate"
    )
    return (
        edges.selectExpr("explode(array(one, other)) AS node", candidate)
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("one", "a"), "one")
        .join(mapping.toDF("other", "b"), "other")
        .filter("a != b")
        .selectExpr("least(a, b) AS one", "greatest(a, b) AS other")
        .distinct()
    )
