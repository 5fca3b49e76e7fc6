"""Traverse parent chains of any depth in a table with one row per ``node``.

Uses pointer jumping: each iteration advances a node's pointer to its target's pointer, so a chain of n edges
takes about log2(n) iterations. Each iteration writes only the paths that were still active.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from rackledger.operators.joins import join_summary
from rackledger.scratch import materialize, materialize_all, materialize_with, release


def traverse_parent_chains(nodes: DataFrame, measure_loops: bool = False) -> DataFrame:
    """Follow ``parent`` from each ``node`` until it is null or not in the table, summing ``weight``.

    Returns ``node``, the chain's ``length`` in nodes, its ``weight``, and the ``label`` of its last node
    as ``last_label``. All three are null for a chain that reaches a cycle, unless ``measure_loops`` is set,
    in which case length and weight cover the distinct nodes visited.
    """
    nodes = materialize(nodes)
    paths = _resolve_chain_ends(nodes)
    resolved = paths.filter("next IS NULL").drop("next")
    unresolved = paths.filter("next IS NOT NULL").select("node")
    if not measure_loops or unresolved.isEmpty():
        return resolved.unionByName(unresolved, allowMissingColumns=True)
    cyclic_paths = _measure_cycles(
        materialize(nodes.join(unresolved, "node", "left_semi"))
    )
    return resolved.unionByName(cyclic_paths, allowMissingColumns=True)


def count_descendants(forest: DataFrame) -> DataFrame:
    """Count the ``descendants`` of each ``node`` in an acyclic parent table.

    After k iterations, each node holds the number of nodes fewer than 2^k edges below it and its ancestor
    exactly 2^k edges above. Adding that count to the ancestor's doubles the depth covered.
    """
    counts = forest.selectExpr("node", "parent AS ancestor", "1L AS below")
    while not (active := counts.filter("ancestor IS NOT NULL")).isEmpty():
        increments = active.groupBy(col("ancestor").alias("node")).agg(
            F.sum("below").alias("received")
        )
        ancestors = active.selectExpr("node AS ancestor", "ancestor AS further")
        updated_counts = join_summary(
            counts.join(increments, "node", "left"), ancestors, "ancestor"
        ).selectExpr(
            "node", "further AS ancestor", "below + zeroifnull(received) AS below"
        )
        previous_counts = counts
        counts = materialize(updated_counts)
        release(previous_counts)
    return counts.selectExpr("node", "below - 1 AS descendants")


def propagate_to_ancestors(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the distinct rows of ``seeds``, repeated for every ancestor of their ``node`` along ``parent``.

    After k iterations, a row has reached all nodes fewer than 2^k hops above its own, and ``edges`` span exactly 2^k.
    Only the chains of the seed nodes are expanded, and cycles are traversed in full.
    """
    value_columns = seeds.drop("node").columns
    reached, count = materialize_with(
        seeds.select("node", *value_columns).distinct(), F.count("*")
    )
    edges = materialize(edges.select("node", "parent").dropna())
    previous_count = 0
    while count > previous_count:
        propagated = join_summary(reached, edges, "node", "inner").select(
            "parent", *value_columns
        )
        next_edges = join_summary(
            edges, edges.toDF("parent", "above"), "parent", "inner"
        ).selectExpr("node", "above AS parent")
        previous_dfs = (reached, edges)
        previous_count = count
        reached, edges = materialize_all(
            reached.union(propagated).distinct(), next_edges
        )
        count = reached.count()
        release(*previous_dfs)
    return reached


def _resolve_chain_ends(nodes: DataFrame) -> DataFrame:
    """Follow each node's chain to its end. ``next`` is null in the result unless the chain reaches a cycle."""
    paths = nodes.selectExpr(
        "node", "label AS last_label", "parent AS next", "1L AS length", "weight"
    )
    resolved = paths.filter("next IS NULL")
    active = paths.filter("next IS NOT NULL")
    active_count = active.count()
    previous_count = None
    # Each iteration resolves the shortest active acyclic chain, so an unchanged count means only cyclic ones remain.
    while active_count and active_count != previous_count:
        successors = resolved.unionByName(active).select(
            col("node").alias("next"), struct(*paths.columns).alias("ahead")
        )
        # A cyclic path doubles its weight on every iteration. That value is never used and may overflow.
        extended = join_summary(active, successors, "next").selectExpr(
            "node",
            "if(ahead IS NULL, last_label, ahead.last_label) AS last_label",
            "ahead.next",
            "length + zeroifnull(ahead.length) AS length",
            "if(ahead IS NULL, weight, try_add(weight, ahead.weight)) AS weight",
        )
        previous_count = active_count
        extended, active_count = materialize_with(extended, F.count("next"))
        resolved = resolved.unionByName(extended.filter("next IS NULL"))
        active = extended.filter("next IS NOT NULL")
    return resolved.unionByName(active)


def _measure_cycles(nodes: DataFrame) -> DataFrame:
    # After at least as many hops as there are nodes, every path has reached its cycle, and a path that
    # started on the cycle has visited all of it. The smallest node it visited is used as the cycle ID.
    paths = nodes.selectExpr("node", "parent AS next", "node AS loop")
    for _ in range((nodes.count() - 1).bit_length()):
        successors = paths.selectExpr(
            "node AS next", "next AS further", "loop AS loop_ahead"
        )
        joined = join_summary(paths, successors, "next")
        paths = materialize(
            joined.selectExpr(
                "node", "further AS next", "least(loop, loop_ahead) AS loop"
            )
        )
    cycle_members = paths.join(
        paths.selectExpr("next AS node").distinct(), "node"
    ).select("node", "loop")
    with_cycle_ids = materialize(nodes.join(cycle_members, "node", "left"))

    # Remove the cycle edges so that every chain ends at the node where it enters its cycle.
    forest = with_cycle_ids.selectExpr(
        "node",
        "if(loop IS NULL, parent, NULL) AS parent",
        "if(loop IS NULL, weight, 0) AS weight",
        "loop AS label",
    )
    cycle_stats = with_cycle_ids.groupBy(col("loop").alias("last_label")).agg(
        F.count("*").alias("loop_length"), F.sum("weight").alias("loop_weight")
    )
    return join_summary(
        _resolve_chain_ends(forest), cycle_stats, "last_label"
    ).selectExpr(
        "node", "length - 1 + loop_length AS length", "weight + loop_weight AS weight"
    )
