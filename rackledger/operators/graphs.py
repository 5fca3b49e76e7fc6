"""Shortest paths, connected components and PageRank over a DataFrame of distinct ``(src, dst)`` edges.

Each algorithm iterates joins and aggregations until convergence. Intermediate results are checkpointed to the shared
scratch directory to truncate lineage, so executor loss costs at most a few iterations. Stale checkpoints are released.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    lit,
    pmod,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rackledger.operators.joins import ROWS_PER_SALT, join_summary, many_to_many_join
from rackledger.scratch import materialize, materialize_all, materialize_with, release

# An iteration advances multiple hops only if the join yields at most this many pairs per edge or known path.
PAIRS_PER_ROW = 16
PASSES_PER_CHECKPOINT = 6

_EDGES_PER_PARTITION = 1_000_000


def shortest_path_lengths(edges_df: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` from each ``src`` to every other reachable node ``dst``.

    Each iteration extends the longest known paths and writes only newly discovered pairs. Extending them by all known
    paths doubles their length (Ioannidis, "On the computation of the transitive closure of relational operators",
    1986), but has cubic cost in a dense component. In that case only shorter paths are used, down to single edges.
    """
    paths_df, path_count = materialize_with(
        edges_df.filter("src != dst").selectExpr("src", "dst", "1 AS hops"), count("*")
    )
    new_paths_df, depth, max_hops = paths_df, 1, 1
    while depth == max_hops:
        frontier_df = new_paths_df.filter(col("hops") == depth).selectExpr(
            "src", "dst AS via"
        )
        stride = _choose_stride(
            frontier_df, paths_df, depth, PAIRS_PER_ROW * path_count
        )
        extensions_df = paths_df.filter(col("hops") <= stride).selectExpr(
            "src AS via", "dst", f"hops + {depth} AS hops"
        )
        candidates_df = many_to_many_join(frontier_df, extensions_df, ["via"]).filter(
            "src != dst"
        )
        unseen_df = (
            candidates_df.groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
            .join(paths_df, ["src", "dst"], "left_anti")
        )
        new_paths_df, new_path_count, max_hops = materialize_with(
            unseen_df, count("*"), F.max("hops")
        )
        paths_df = paths_df.unionByName(new_paths_df)
        path_count = path_count + new_path_count
        depth = depth + stride
    return paths_df


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the minimum node of its component as ``group_id``.

    The minimum node itself is omitted. Alternates large-star and small-star steps until the graph is a star forest
    (Kiveris et al., "Connected components in MapReduce and beyond", 2014). The edge count never increases.
    """
    oriented_df = edges_df.filter("src != dst").selectExpr(
        "greatest(src, dst) AS node", "least(src, dst) AS lower"
    )
    current_df = materialize(oriented_df.distinct())
    while not _is_star_forest(current_df):
        previous_df = current_df
        current_df = materialize(_small_star(_large_star(current_df)))
        release(previous_df)
    return current_df.selectExpr("node", "lower AS group_id")


def page_rank(
    nodes_df: DataFrame,
    edges_df: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute the PageRank ``score`` of each distinct ``node`` to within a relative ``tolerance``.

    Dangling nodes distribute their score across all nodes. This only scales the solution, so the scores are
    the normalized series 1 + M1 + MM1 + ..., where M is the damped transition matrix. Each iteration adds as many
    terms as the current power of M. Squaring the matrix doubles that number and is repeated while the matrix stays
    sparse, which saves most of the roughly 100 steps of plain power iteration. The matrix is then
    partitioned once and cached, so only the scores are shuffled.
    """
    weights_df = edges_df.groupBy("src").agg((lit(damping) / count("*")).alias("share"))
    matrix_df, edge_count = materialize_with(
        join_summary(edges_df, weights_df, "src"), count("*")
    )
    ranks_df = nodes_df.selectExpr("node", "1D AS mass")
    max_delta = 1
    total_mass = None
    # Once every entry of a term is within the tolerance, so is each node's relative error from the remaining terms.
    while (
        max_delta > tolerance
        and _estimate_squaring_cost(matrix_df) <= PAIRS_PER_ROW * edge_count
    ):
        previous_dfs = ranks_df, matrix_df
        ranks_df, matrix_df = materialize_all(
            _add_terms(ranks_df.withColumn("newest", col("mass")), matrix_df),
            _square_matrix(matrix_df),
        )
        max_delta, total_mass = ranks_df.agg(
            zeroifnull(F.max("newest")), F.sum("mass")
        ).first()
        release(*previous_dfs)
    if max_delta > tolerance:
        ranks_df, total_mass = _run_power_iteration(
            ranks_df.withColumn("newest", col("mass")), matrix_df, tolerance
        )
    release(matrix_df)
    return ranks_df.select("node", (col("mass") / total_mass).alias("score"))


def _choose_stride(
    frontier_df: DataFrame, paths_df: DataFrame, depth: int, pair_budget: int
) -> int:
    """Return the largest stride, a power of two or ``depth``, that extends the frontier within ``pair_budget``."""
    if depth == 1:
        return 1
    outgoing_df = paths_df.groupBy(
        col("src").alias("via"), expr("length(bin(hops - 1)) * int(hops > 1) AS power")
    ).count()
    incoming_df = frontier_df.groupBy("via").agg(
        count("*").cast("double").alias("arriving")
    )
    pair_counts_df = (
        outgoing_df.join(incoming_df, "via")
        .groupBy("power")
        .agg(expr("sum(count * arriving)"))
    )
    stride = 1
    for power, pair_count in sorted(pair_counts_df.collect()):
        pair_budget -= pair_count
        if pair_budget >= 0:
            stride = min(2**power, depth)
    return stride


def _run_power_iteration(
    ranks_df: DataFrame, matrix_df: DataFrame, tolerance: float
) -> tuple[DataFrame, float]:
    """Iterate with a fixed matrix until the tail of the series can be estimated within ``tolerance``.

    The minimum and maximum per-node ratios of consecutive terms also bound all later ratios (Collatz, 1942). In a
    well-connected graph these bounds converge long before the terms vanish, leaving a geometric series as the tail.
    Adjacency lists of high-degree nodes are salted to spread them across tasks.
    """
    salt_counts_df = matrix_df.groupBy(col("src").alias("node")).agg(
        ceil(count("*") / ROWS_PER_SALT).alias("salts")
    )
    edges_df = join_summary(
        matrix_df.withColumnRenamed("src", "node"), salt_counts_df, "node"
    )
    adjacency_df = (
        edges_df.withColumn("salt", pmod(xxhash64("dst"), "salts"))
        .repartition(matrix_df.count() // _EDGES_PER_PARTITION + 1, "node", "salt")
        .groupBy("node", "salt")
        .agg(collect_list(struct("dst", "share")).alias("targets"))
        .persist()
    )
    ranks_df = ranks_df.join(salt_counts_df, "node", "left").fillna({"salts": 1})
    error_bound = 1
    term_ratio = try_divide("newest", "previous")
    metrics = [
        F.max("newest"),
        F.min(term_ratio),
        F.max(term_ratio),
        F.sum("mass"),
        F.sum("newest"),
    ]
    try:
        adjacency_df.count()
        while error_bound > tolerance:
            previous_df = ranks_df
            for _ in range(PASSES_PER_CHECKPOINT):
                ranks_df = _propagate_mass(ranks_df, adjacency_df)
            ranks_df, max_delta, min_ratio, max_ratio, total_mass, total_delta = (
                materialize_with(ranks_df, *map(zeroifnull, metrics))
            )
            release(previous_df)
            tail_factor = min_ratio / (1 - min_ratio)
            error_bound = max_delta * (
                min(max_ratio / (1 - max_ratio) - tail_factor, 1)
                if max_ratio < 1
                else 1
            )
    finally:
        adjacency_df.unpersist()
    return (
        ranks_df.withColumn("mass", col("mass") + tail_factor * col("newest")),
        total_mass + tail_factor * total_delta,
    )


def _propagate_mass(ranks_df: DataFrame, adjacency_df: DataFrame) -> DataFrame:
    """Apply the :func:`_add_terms` update reading ``ranks_df`` once, so the plan grows linearly across iterations."""
    senders_df = ranks_df.withColumn(
        "salt", expr("explode(sequence(0, salts - 1))")
    ).join(adjacency_df, ["node", "salt"], "left")
    messages_df = senders_df.selectExpr(
        """inline(array_append(
               transform(coalesce(targets, array()), edge -> struct(
                   edge.dst AS node, 0L AS salts, 0D AS mass, newest * edge.share AS newest, 0D AS previous)),
               struct(node, salts, if(salt = 0, mass, 0) AS mass, 0D AS newest, newest AS previous)))"""
    )
    agg_exprs = [
        "max(salts) AS salts",
        "sum(mass + newest) AS mass",
        "sum(newest) AS newest",
        "max(previous) AS previous",
    ]
    return messages_df.groupBy("node").agg(*map(expr, agg_exprs))


def _add_terms(ranks_df: DataFrame, matrix_df: DataFrame) -> DataFrame:
    senders_df = ranks_df.filter("newest > 0").selectExpr("node AS src", "newest")
    active_edges_df = join_summary(matrix_df, senders_df, "src", "inner")
    contributions_df = active_edges_df.selectExpr(
        "dst AS node", "0D AS mass", "newest * share AS newest"
    )
    return (
        ranks_df.withColumn("newest", lit(0.0))
        .unionByName(contributions_df)
        .groupBy("node")
        .agg(expr("sum(mass + newest) AS mass"), F.sum("newest").alias("newest"))
    )


def _square_matrix(matrix_df: DataFrame) -> DataFrame:
    first_hop_df = matrix_df.selectExpr("src", "dst AS via", "share AS first_share")
    paths_df = many_to_many_join(
        first_hop_df, matrix_df.withColumnRenamed("src", "via"), ["via"]
    )
    return paths_df.groupBy("src", "dst").agg(expr("sum(first_share * share) AS share"))


def _estimate_squaring_cost(matrix_df: DataFrame) -> float:
    endpoints_df = matrix_df.selectExpr(
        "stack(2, src, true, dst, false) AS (node, leaves)"
    )
    pair_counts_df = endpoints_df.groupBy("node").agg(
        expr("double(count_if(leaves)) * count_if(NOT leaves) AS pairs")
    )
    return pair_counts_df.agg(F.sum("pairs")).first()[0] or 0


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("lower").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "lower")
    return (
        join_summary(edges_df, min_neighbours_df, "lower")
        .selectExpr("node", "coalesce(least, lower) AS lower")
        .distinct()
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    with_min_df = join_summary(
        edges_df, _min_neighbours(edges_df), "node", match_nulls=True
    )
    return with_min_df.selectExpr(
        "if(lower = least, node, lower) AS node", "least AS lower"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, lower, false) AS (node, is_upper)"
    )
    node_status_df = endpoints_df.groupBy("node").agg(
        expr("any(is_upper) AND count(*) > 1 AS is_unsettled")
    )
    return node_status_df.filter("is_unsettled").isEmpty()
