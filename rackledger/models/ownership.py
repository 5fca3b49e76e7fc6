"""Suggest which application an untagged virtual machine belongs to.

Each piece of evidence links a machine to an application with a strength from 0 to 1. A reliability weight
for each evidence type is learned from the tagged machines, and a machine's evidence is then combined as
independent probabilities (noisy-OR). A machine's own tag is excluded from its evidence, so the suggestions
for tagged machines can be used to measure accuracy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from rackledger.functions.text import app_key, machine_key
from rackledger.loaders.assets import DATABASES, read_asset_rows
from rackledger.loaders.inventory import read_latest_run
from rackledger.loaders.inventory_columns import VMS
from rackledger.loaders.nas import parse_share_records
from rackledger.operators.joins import join_summary
from rackledger.operators.rows import explode_tokens
from rackledger.scratch import materialize
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing


def vm_app_suggestions(
    spark: SparkSession, source: str, target: str | None = None, min_share: float = 0.2
) -> DataFrame:
    """Suggest an application for each current untagged virtual machine, or null if there is no evidence.

    A folder, a host or a machine's assets are evidence for each application with at least ``min_share`` of their rows.
    All rows are counted before filtering. A lower threshold admits weaker evidence, up to 1 / ``min_share``
    candidates per machine and evidence type.

    ``evidence`` lists the evidence types behind a suggestion. Accuracy on the tagged machines is written to
    the table ``vm_app_suggestions_quality``.
    """
    landing = Landing(spark, source)
    machines = materialize(
        read_latest_run(
            landing,
            VMS.only("vm_name", "app_id", "vcenter", "vcenter_folder", "current_host"),
        ).select(
            "resource_id",
            "vm_name",
            machine_key("vm_name").alias("machine"),
            app_key("app_id").alias("tag"),
            expr("coalesce(vcenter, '') || '/' || vcenter_folder AS folder"),
            machine_key("current_host").alias("host"),
        )
    )
    databases = read_asset_rows(landing, DATABASES).selectExpr(
        "'database' AS kind", "host_name", "app_id"
    )
    mounts = explode_tokens(
        explode_tokens(
            parse_share_records(landing.payloads("export_files")), "clients"
        ),
        "own_app_ids",
    )
    assets = databases.union(
        mounts.selectExpr("'share'", "clients", "own_app_ids")
    ).select(
        "kind",
        machine_key("host_name").alias("machine"),
        app_key("app_id").alias("app"),
    )
    suggestions = materialize(suggest_applications(machines, assets, min_share))
    metrics = suggestions.filter("tag IS NOT NULL").selectExpr(
        "count(*) AS tagged_vms",
        "count(suggested_app) AS suggested",
        "try_divide(count_if(suggested_app = tag), count(suggested_app)) AS accuracy",
    )
    Warehouse(spark, target).table("vm_app_suggestions_quality").replace(metrics)
    return suggestions.filter("tag IS NULL").select(
        "resource_id", "vm_name", "suggested_app", "confidence", "evidence"
    )


def suggest_applications(
    machines: DataFrame, assets: DataFrame, min_share: float
) -> DataFrame:
    """Add ``suggested_app``, ``confidence`` and ``evidence`` to all machines, tagged or not.

    ``assets`` has one ``(kind, machine, app)`` row for each application asset that a machine uses.
    """
    neighbour_evidence = _find_neighbour_evidence(machines, min_share)
    evidence = materialize(
        neighbour_evidence.unionByName(
            _find_asset_evidence(machines, assets, min_share)
        )
    )
    # Fit a least-squares factor per evidence type that scales strengths to hit rates, with a prior of 0.5.
    weights = (
        evidence.groupBy("kind")
        .agg(
            expr("zeroifnull(sum(strength) FILTER (WHERE app = tag)) AS hits"),
            expr(
                "zeroifnull(sum(strength * strength) FILTER (WHERE tag IS NOT NULL)) AS weight"
            ),
        )
        .selectExpr("kind", "(hits + 0.5) / (weight + 1) AS trust")
    )
    candidates = (
        join_summary(evidence, weights, "kind")
        .groupBy("resource_id", "app")
        .agg(
            expr("round(exp(sum(log1p(-least(trust * strength, 0.99)))), 6) AS doubt"),
            expr("array_join(array_sort(collect_set(kind)), ',') AS evidence"),
        )
    )
    top_candidates = candidates.groupBy("resource_id").agg(
        F.min(struct("doubt", "app", "evidence")).alias("best")
    )
    return machines.join(top_candidates, "resource_id", "left").selectExpr(
        "* EXCEPT (best)",
        "best.app AS suggested_app",
        "1 - best.doubt AS confidence",
        "best.evidence",
    )


def _find_neighbour_evidence(machines: DataFrame, min_share: float) -> DataFrame:
    """Derive evidence from the tags of other machines in the same folder or on the same host."""
    locations = machines.unpivot(
        ["resource_id", "tag"], ["folder", "host"], "kind", "place"
    )
    dominant_apps = _find_dominant_apps(
        locations.withColumnRenamed("tag", "app"), ["kind", "place"], min_share
    )
    return (
        join_summary(locations, dominant_apps, ["kind", "place"], "inner")
        .withColumns(
            {
                "votes": expr("votes - int(app <=> tag)"),
                "voters": expr("voters - int(tag IS NOT NULL)"),
            }
        )
        .filter(f"votes > 0 AND votes >= {min_share} * voters")
        .selectExpr(
            "resource_id", "tag", "kind", "app", "votes / (voters + 1) AS strength"
        )
    )


def _find_asset_evidence(
    machines: DataFrame, assets: DataFrame, min_share: float
) -> DataFrame:
    """Derive evidence from the applications that own a machine's databases and mounted shares."""
    dominant_apps = _find_dominant_apps(assets, ["kind", "machine"], min_share)
    return join_summary(machines, dominant_apps, "machine", "inner").selectExpr(
        "resource_id", "tag", "kind", "app", "votes / (voters + 1) AS strength"
    )


def _find_dominant_apps(df: DataFrame, keys: list[str], min_share: float) -> DataFrame:
    """Return applications with at least ``min_share`` of a key's rows, with their count (``votes``) and the total (``voters``)."""
    app_counts = (
        df.dropna(subset=[*keys, "app"])
        .groupBy(*keys, "app")
        .agg(count("*").alias("votes"))
    )
    totals = app_counts.groupBy(*keys).agg(F.sum("votes").alias("voters"))
    return join_summary(app_counts, totals, keys, "inner").filter(
        f"votes >= {min_share} * voters"
    )
