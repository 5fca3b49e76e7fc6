"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import datetime
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    input_file_name,
    lit,
    regexp_substr,
    spark_partition_id,
)

from rackledger.catalog import jobs
from rackledger.errors import LoadError
from rackledger.filesystem import Location
from rackledger.loaders.inventory import read_latest_run
from rackledger.loaders.inventory_columns import VMS
from rackledger.operators import chains, joins
from rackledger.operators.graphs import shortest_path_lengths
from rackledger.operators.joins import join_summary, lookup_join
from rackledger.scratch import (
    materialize,
    materialize_all,
    release,
    scratch_scope,
    get_checkpoint_dir,
)
from rackledger.sources.backup_log import compact_jobs, read_latest_jobs
from rackledger.sources.landing import Landing
from tests.comparing import settings, to_sorted_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SMALL_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "50",
}


def get_final_plan(df: DataFrame) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def make_skewed_df(spark, payload_col: str) -> DataFrame:
    return spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", f"md5(string(id)) AS {payload_col}"
    )


def test_join_summary_splits_skewed_key_when_joining_unmaterialized_aggregate(spark):
    skewed_df = make_skewed_df(spark, "payload")
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_final_plan(
            join_summary(skewed_df, skewed_df.groupBy("key").count(), "key")
        )


def test_lookup_join_splits_skewed_key_on_left_side(spark):
    master_df = spark.range(90_000).selectExpr("nullif(id, 0) AS key", "id")
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        assert "skew=true" in get_final_plan(
            lookup_join(make_skewed_df(spark, "payload"), master_df, "key")
        )


@pytest.mark.parametrize("entry", ["entry", "if(key IS NULL, 'copy', entry)"])
def test_lookup_join_balances_partitions_when_master_is_skewed(spark, entry):
    records_df = spark.range(1000).selectExpr("if(id < 20, NULL, id) AS key", "id")
    master_df = make_skewed_df(spark, "entry").selectExpr("key", f"{entry} AS entry")
    with settings(spark, NO_BROADCAST_CONF | SMALL_PARTITIONS_CONF):
        joined_df = lookup_join(records_df, master_df, "key")
        partition_sizes = [
            count
            for _, count in to_sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == 20 * 30_000 + 980
    assert max(partition_sizes) <= sum(partition_sizes) * max(
        1 / 3, 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    ("record_rows", "master_rows"), [(20_000, 1000), (200_000, 100)]
)
def test_lookup_join_distributes_key_based_on_output_row_count(
    spark, record_rows, master_rows
):
    input_dfs = [
        spark.range(size).selectExpr("string(id < 0) AS key", "id")
        for size in (record_rows, master_rows)
    ]
    with settings(spark, NO_BROADCAST_CONF):
        partition_sizes = [
            count
            for _, count in to_sorted_tuples(
                lookup_join(*input_dfs, "key").groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(partition_sizes) == record_rows * master_rows
    assert max(partition_sizes) <= sum(partition_sizes) * max(
        1 / 4, 2 / spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("view_cells", 1),
        ("view_schema_inference", 1),
        ("paged_scan_audit", 3),
        ("vm_rightsizing", 2),
        ("cluster_capacity", 2),
        ("hardware_expiry_plan", 1),
        ("nas_capacity_rollup", 2),
        ("master_key_audit", 6),
        ("backup_failure_streaks", 1),
    ],
)
def test_payloads_are_read_once_and_decoded_in_the_jvm(spark, small_sample, job, scans):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(jobs()[job](spark, small_sample))
    assert plan.count("FileScan") == scans
    assert not re.search("Python|MapInArrow|Cartesian|NestedLoop", plan)


def test_latest_run_filter_is_pushed_down_to_scan(spark, small_sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_final_plan(
            read_latest_run(Landing(spark, small_sample), VMS.only("vm_name"))
        )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert len(scans) == 2 and all(
        "EqualTo(run_date,2025-03-09)" in scan for scan in scans
    )
    assert "EqualTo(endpoint,properties)" in scans[1]


def test_backup_log_scan_prunes_unused_columns(spark, small_sample):
    plan = get_final_plan(jobs()["backup_peak_concurrency"](spark, small_sample))
    (columns,) = re.findall(r"FileScan parquet \[(.*?)\]", plan)
    assert re.findall(r"(\w+)#", columns) == [
        "job_id",
        "server_name",
        "started_at",
        "finished_at",
        "reported_at",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_scratch_scope_releases_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_files = [
            file
            for df in materialize_all(unscoped_df, unscoped_df)
            for file in df.inputFiles()
        ]
        release(unscoped_df.filter("id > 0"))
    assert (
        unscoped_df.count() == 3
        and scoped_files
        and not any(Location(spark, file).exists() for file in scoped_files)
    )


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LoadError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_compacted_log_is_read_without_shuffle_until_new_lines_arrive(spark, landing):
    landing.job(1, "running", reported_at=datetime(2025, 3, 8))
    landing.job(1, "failed")
    landing_zone = Landing(spark, landing.write())
    compact_jobs(landing_zone)
    compacted_df = read_latest_jobs(landing_zone, "job_status")
    assert to_sorted_tuples(compacted_df) == [
        (1, "failed")
    ] and "Exchange" not in get_final_plan(compacted_df)
    landing.job(2)
    landing.write()
    assert to_sorted_tuples(read_latest_jobs(landing_zone, "job_status")) == [
        (1, "failed"),
        (2, "success"),
    ]


def test_paths_through_hub_node_are_salted_and_written_once(spark):
    edges_df = spark.range(1, 1501).selectExpr(
        "stack(2, -id, 0L, 0L, id) AS (src, dst)"
    )
    with settings(spark, NO_BROADCAST_CONF), patch.object(
        joins, "salted_pairs", wraps=joins.salted_pairs
    ) as salting_spy:
        paths_df = shortest_path_lengths(edges_df)
    folder_col = regexp_substr(input_file_name(), lit(r"rows-\w+"))
    assert salting_spy.called
    folder_counts_df = (
        paths_df.select("hops", folder_col.alias("folder"))
        .groupBy("hops", "folder")
        .count()
    )
    assert to_sorted_tuples(folder_counts_df.drop("folder")) == [
        (1, 3000),
        (2, 1500**2),
    ]
    assert folder_counts_df.select("folder").distinct().count() == 2


def test_completed_traversals_are_not_rewritten(spark):
    nodes_df = spark.range(5000).selectExpr(
        "id node", "if(id < 64, id - 1, -1) parent", "1 weight", "id label"
    )
    with patch.object(
        chains, "materialize_with", wraps=chains.materialize_with
    ) as materialize_spy:
        assert (
            chains.traverse_parent_chains(nodes_df).agg(F.max("length")).first()[0]
            == 64
        )
    assert (
        sum(call.args[0].count() for call in materialize_spy.call_args_list)
        < 5000 + 7 * 64
    )
