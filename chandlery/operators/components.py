"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame

from chandlery.functions import aliased_columns
from chandlery.operators.joins import lookup
from chandlery.sources.scratch import materialize_narrow


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (smallest node id) and the component's `size`.

    `edge_list` has two columns, one per endpoint, and is read several times. In each iteration
    every node merges into the neighbour with the lowest hash. The graph shrinks by a constant
    factor on average, so even a long chain needs only a logarithmic number of iterations.
    """
    edges = edge_list.toDF("a", "b")
    leader_mappings = []
    while not leader_mappings or not edges.isEmpty():
        leader_mappings.append(_select_leaders(edges, seed=len(leader_mappings)))
        edges = materialize_narrow(_contract_edges(edges, leader_mappings[-1]))

    leaders = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        resolved = lookup(mapping, leaders.toDF("leader", "final"), "leader")
        leaders = resolved.selectExpr("node", "coalesce(final, leader) AS leader")
    leaders = materialize_narrow(leaders)
    components = leaders.groupBy("leader").agg(
        *aliased_columns(component="min(node)", size="count(*)")
    )
    return lookup(leaders, components, "leader").drop("leader")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest hash among it and its neighbours."""
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS offer",
    )
    return candidates.groupBy("node").agg(
        *aliased_columns(leader=f"min_by(offer, xxhash64({seed}, offer))")
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(edges, leaders.toDF(endpoint, f"new_{endpoint}"), endpoint)
    non_loop_edges = edges.filter("NOT new_a <=> new_b")
    return non_loop_edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()
