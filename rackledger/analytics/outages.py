"""Impact analysis for hardware outages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sort_array,
    when,
)

from rackledger.functions.text import app_key, machine_key
from rackledger.loaders.assets import DATABASES, HARDWARE, MIDDLEWARE, read_asset_rows
from rackledger.loaders.inventory import read_latest_run
from rackledger.loaders.inventory_columns import VMS
from rackledger.operators.chains import propagate_to_ancestors
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary, many_to_many_join
from rackledger.scratch import materialize, materialize_all
from rackledger.sources.landing import Landing

_COMPONENT_TYPES = ("vms", "databases", "middleware")


def hardware_outage_impact(spark: SparkSession, source: str) -> DataFrame:
    """List the applications partly or fully affected by an outage of each server and each of its ancestor assets.

    An application's components are its current VMs, databases and middleware. A VM runs on the servers that match its
    host name. Software runs on the servers that match its host name, and on the servers of every VM with that name.
    A component is counted once per asset it depends on, even if several paths lead to that asset.

    Components with the same hosts are aggregated before they are joined to the hardware hierarchy, so the cost scales
    with the number of placements rather than the number of components times the hierarchy depth.
    """
    landing = Landing(spark, source)
    assets = read_asset_rows(landing, HARDWARE).filter("asset_id IS NOT NULL")
    server_name = when(col("cs_type") == "server", machine_key("cs_name"))
    hardware, vms = materialize_all(
        assets.select("asset_id", "parent_id", server_name.alias("host")),
        read_latest_run(landing, VMS).select(
            "resource_id", "app_id", "vm_name", "current_host"
        ),
    )
    components = [
        _select_app_components(vms, "vms", col("resource_id"), "current_host"),
        _select_app_components(
            read_asset_rows(landing, DATABASES),
            "databases",
            col("asset_id"),
            "host_name",
        ),
        _select_app_components(
            read_asset_rows(landing, MIDDLEWARE),
            "middleware",
            col("asset_id"),
            "ss_name",
        ),
    ]
    hosts = sort_array(collect_set("host")).alias("hosts")
    component_hosts = (
        union_by_name(components).groupBy("app_key", "kind", "part").agg(hosts)
    )
    placements = materialize(
        component_hosts.groupBy("app_key", "kind", "hosts").agg(
            count("*").alias("parts")
        )
    )

    placement_hosts = placements.selectExpr(
        "* EXCEPT (hosts)",
        "sha2(to_json(hosts), 256) AS placement",
        "kind != 'vms' AS is_software",
        "explode(hosts) AS host",
    )
    dependencies = many_to_many_join(
        placement_hosts,
        _host_asset_dependencies(hardware, vms),
        ["is_software", "host"],
    )
    counts = (
        F.sum(when(col("kind") == kind, col("parts")).otherwise(0)).alias(kind)
        for kind in _COMPONENT_TYPES
    )
    impact = (
        dependencies.drop("host").distinct().groupBy("asset_id", "app_key").agg(*counts)
    )
    app_totals = placements.groupBy("app_key").agg(F.sum("parts").alias("app_parts"))
    return join_summary(impact, app_totals, "app_key").withColumn(
        "whole_app", expr(f"{' + '.join(_COMPONENT_TYPES)} = app_parts")
    )


def _select_app_components(
    df: DataFrame, kind: str, component_id: Column, host_column: str
) -> DataFrame:
    components = df.select(
        app_key("app_id"),
        lit(kind),
        component_id.cast("string"),
        machine_key(host_column),
    )
    return components.toDF("app_key", "kind", "part", "host").dropna(
        subset=["app_key", "part"]
    )


def _host_asset_dependencies(hardware: DataFrame, vms: DataFrame) -> DataFrame:
    """Map each (``host``, ``is_software``) pair to every ``asset_id`` that such a component depends on."""
    assets = hardware.groupBy(col("asset_id").alias("node")).agg(
        F.min("parent_id").alias("parent")
    )
    edges = join_summary(
        assets, assets.selectExpr("node AS parent"), "parent", "left_semi"
    )
    servers = hardware.filter("host IS NOT NULL").selectExpr("host", "asset_id AS node")
    host_assets = propagate_to_ancestors(servers, edges).selectExpr(
        "host", "node AS asset_id"
    )

    guests = vms.select(
        machine_key("vm_name").alias("guest"), machine_key("current_host").alias("host")
    )
    vm_assets = many_to_many_join(
        guests.dropna().distinct(), host_assets, ["host"]
    ).selectExpr("guest", "asset_id", "true")
    direct_assets = host_assets.withColumn("is_software", explode(lit([False, True])))
    return materialize(direct_assets.union(vm_assets).distinct())
