"""Graph analytics for application dependencies, hardware entity resolution and the hardware hierarchy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    from_json,
    transform,
)

from rackledger.functions.text import folded, machine_key
from rackledger.loaders.assets import APPLICATIONS, HARDWARE, read_asset_rows
from rackledger.operators.chains import count_descendants, traverse_parent_chains
from rackledger.operators.graphs import (
    connected_components,
    page_rank,
    shortest_path_lengths,
)
from rackledger.operators.joins import join_summary
from rackledger.scratch import materialize
from rackledger.sources.landing import Landing


def app_dependency_impact(spark: SparkSession, source: str) -> DataFrame:
    """List each application's direct and transitive dependencies and flag the mutual ones."""
    paths = shortest_path_lengths(
        _drop_self_loops(_read_app_dependencies(Landing(spark, source)))
    )
    reverse_paths = paths.selectExpr("dst AS src", "src AS dst", "true AS leads_back")
    return paths.join(reverse_paths, ["src", "dst"], "left").selectExpr(
        "src AS app_id",
        "dst AS dependency_id",
        "hops",
        "leads_back IS NOT NULL AS mutual",
    )


def app_criticality_rank(spark: SparkSession, source: str) -> DataFrame:
    """Score application criticality by running PageRank on the dependency graph."""
    dependencies = materialize(_read_app_dependencies(Landing(spark, source)))
    endpoints = dependencies.selectExpr(
        "stack(2, src, false, dst, src != dst) AS (node, is_depended_on)"
    )
    nodes = (
        endpoints.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(count_if("is_depended_on").alias("dependents"))
    )
    scores = page_rank(nodes, _drop_self_loops(dependencies))
    return nodes.join(scores, "node").withColumnRenamed("node", "app_id")


def hardware_identity_groups(
    spark: SparkSession, source: str, max_holders: int = 20
) -> DataFrame:
    """Group hardware records of the same machine by transitively matching names, serial numbers or addresses.

    An identifier shared by more than ``max_holders`` assets is treated as a placeholder and ignored.
    """
    assets = read_asset_rows(Landing(spark, source), HARDWARE).filter(
        "asset_id IS NOT NULL"
    )
    by_kind = assets.select(
        "asset_id",
        array(machine_key("cs_name")).alias("name"),
        array(folded("cs_serial")).alias("serial"),
        transform(from_json("addresses", "array<string>"), folded).alias("address"),
    ).unpivot("asset_id", None, "kind", "marks")
    identifiers = materialize(
        by_kind.select("asset_id", "kind", explode("marks").alias("mark")).distinct()
    )
    match_keys = (
        identifiers.filter("mark NOT IN ('', 'unknown')")
        .groupBy("kind", "mark")
        .agg(count("*").alias("holders"), F.min("asset_id").alias("first_holder"))
        .filter(col("holders").between(2, max_holders))
    )
    # Linking each asset to the lowest asset ID per identifier gives the same components as linking all pairs.
    edges = join_summary(identifiers, match_keys, ["kind", "mark"], "inner").selectExpr(
        "asset_id AS src", "first_holder AS dst"
    )
    groups = connected_components(edges).withColumnRenamed("node", "asset_id")
    members = identifiers.select("asset_id").distinct().join(groups, "asset_id", "left")
    members = members.withColumn("group_id", coalesce("group_id", "asset_id"))
    return join_summary(
        members, groups.groupBy("group_id").count(), "group_id"
    ).selectExpr("asset_id", "group_id", "zeroifnull(count) + 1 AS group_size")


def hardware_containment(spark: SparkSession, source: str) -> DataFrame:
    """Find each asset's top ancestor in the chassis, rack and room hierarchy, and count the asset's descendants.

    The outcome is ``rooted`` if the parent chain ends at an asset without a parent, ``orphaned`` if it ends
    at an unknown parent, and ``looped`` if it runs into a cycle.
    """
    hardware = read_asset_rows(Landing(spark, source), HARDWARE).filter(
        "asset_id IS NOT NULL"
    )
    assets = materialize(
        hardware.groupBy(col("asset_id").alias("node")).agg(
            F.min("parent_id").alias("parent")
        )
    )
    label_expr = "struct(node AS top, if(parent IS NULL, 'rooted', 'orphaned') AS outcome) AS label"
    chains = traverse_parent_chains(assets.selectExpr("*", label_expr, "0 AS weight"))
    descendant_counts = count_descendants(
        assets.join(chains.filter("length IS NOT NULL"), "node", "left_semi")
    )
    return chains.join(descendant_counts, "node", "left").selectExpr(
        "node AS asset_id",
        "coalesce(last_label.outcome, 'looped') AS outcome",
        "last_label.top AS top_asset_id",
        "int(length - 1) AS depth",
        "descendants AS contained_assets",
    )


def _read_app_dependencies(landing: Landing) -> DataFrame:
    """Return the distinct dependency edges, with a null ``dst`` for applications that have no dependencies."""
    applications = read_asset_rows(landing, APPLICATIONS).filter("app_id IS NOT NULL")
    dependency = explode_outer(from_json("depends_on", "array<string>"))
    return applications.select(
        col("app_id").alias("src"), dependency.alias("dst")
    ).distinct()


def _drop_self_loops(dependencies: DataFrame) -> DataFrame:
    return dependencies.filter("src != dst")
