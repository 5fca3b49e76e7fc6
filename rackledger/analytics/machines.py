"""VM and host analytics: capacity, rightsizing, tag usage and name reconciliation across sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode_outer,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from rackledger.functions.numbers import to_double, total
from rackledger.functions.payloads import NO_TAGS
from rackledger.functions.text import folded, machine_key
from rackledger.loaders.assets import DATABASES, HARDWARE, MIDDLEWARE, read_asset_rows
from rackledger.loaders.backups import client_rows
from rackledger.loaders.inventory import (
    read_all_runs,
    read_latest_run,
    get_latest_run_date,
    read_combined_inventories,
)
from rackledger.loaders.inventory_columns import HOSTS, VMS
from rackledger.loaders.san import SERVER_VIEW, read_storage_records
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary
from rackledger.sources.landing import Landing

POWERED_ON = "power_state = 'Powered On'"
HOST_IS_USABLE = (
    "connection_state = 'connected' AND maintenance_state = 'notInMaintenance'"
)

_IS_HOST_OR_RUNNING = f"resource_kind = '{HOSTS.resource_kind}' OR {POWERED_ON}"


def cluster_capacity(spark: SparkSession, source: str) -> DataFrame:
    """Compare the CPU and memory allocated to running VMs with host capacity, per cluster and run."""
    host_spec = HOSTS.only("vcenter", "cluster", "cores", "host_memory_gb")
    vm_spec = VMS.only("vcenter", "cluster", "power_state", "virtual_cpu", "memory")
    clusters = (
        read_combined_inventories(Landing(spark, source), [host_spec, vm_spec])
        .filter(_IS_HOST_OR_RUNNING)
        .groupBy("run_date", "vcenter", "cluster")
        .agg(
            count_if(isnull("power_state")).alias("hosts"),
            count("power_state").alias("vms"),
            total(to_double(col("cores"))).alias("host_cores"),
            total(to_double(col("virtual_cpu"))).alias("vm_cpus"),
            total("host_memory_gb").alias("host_memory_gb"),
            total("memory").alias("vm_memory_gb"),
        )
    )
    return clusters.withColumns(
        {
            "cpu_overcommit": try_divide("vm_cpus", "host_cores"),
            "memory_overcommit": try_divide("vm_memory_gb", "host_memory_gb"),
        }
    )


def cluster_failover_headroom(spark: SparkSession, source: str) -> DataFrame:
    """Check whether each cluster's running VMs would still fit in memory if its largest host failed.

    Uses the latest host run and each VM's used memory, falling back to allocated memory if no usage is reported.
    A host is usable only if it is known to be connected and not in maintenance. The memory metrics are null if the
    memory of a usable host or a running VM is unknown.
    """
    landing = Landing(spark, source)
    run_dates = [get_latest_run_date(landing, HOSTS)]
    cluster_keys = ("vcenter", "cluster")
    host_spec = HOSTS.only(
        *cluster_keys, "host_memory_gb", "connection_state", "maintenance_state"
    )
    vm_spec = VMS.only(*cluster_keys, "power_state", "memory_utilization", "memory")
    is_usable = expr(HOST_IS_USABLE)
    is_vm = isnotnull("power_state")
    usable_memory = when(is_usable, col("host_memory_gb"))
    vm_memory = coalesce("memory_utilization", "memory")
    failover_memory = zeroifnull(F.sum(usable_memory) - F.max(usable_memory))
    clusters = (
        read_combined_inventories(landing, [host_spec, vm_spec], run_dates)
        .filter(_IS_HOST_OR_RUNNING)
        .filter("cluster IS NOT NULL")
        .groupBy(*cluster_keys)
        .agg(
            count_if(~is_vm).alias("hosts"),
            count_if(is_usable).alias("usable_hosts"),
            when(count(usable_memory) == count_if(is_usable), failover_memory).alias(
                "surviving_memory_gb"
            ),
            when(count(vm_memory) == count_if(is_vm), total(vm_memory)).alias(
                "used_memory_gb"
            ),
        )
    )
    return clusters.selectExpr(
        "*",
        "round(surviving_memory_gb - used_memory_gb, 2) AS headroom_gb",
        "headroom_gb >= 0 AS survives",
    )


def vm_rightsizing(
    spark: SparkSession, source: str, idle_cpu: float = 5.0, min_runs: int = 3
) -> DataFrame:
    """Find running VMs whose CPU usage stayed below ``idle_cpu`` percent and report their unused memory."""
    usage_columns = ["cpu_usage", "memory", "memory_utilization"]
    runs = read_all_runs(
        Landing(spark, source),
        VMS.only("vm_name", "app_id", "power_state", *usage_columns),
    )
    vm_stats = (
        runs.filter(POWERED_ON)
        .dropna(subset=usage_columns)
        .groupBy("resource_id")
        .agg(
            max_by(struct("vm_name", "app_id", "memory"), "run_date").alias("latest"),
            count("*").alias("runs"),
            avg("cpu_usage").alias("mean_cpu_usage"),
            F.max("cpu_usage").alias("peak_cpu_usage"),
            F.max("memory_utilization").alias("peak_memory_used"),
        )
    )
    return vm_stats.filter(
        (col("runs") >= min_runs) & (col("peak_cpu_usage") < idle_cpu)
    ).selectExpr(
        "resource_id",
        "latest.vm_name",
        "latest.app_id",
        "runs",
        "mean_cpu_usage",
        "peak_cpu_usage",
        "latest.memory",
        "peak_memory_used",
        "greatest(latest.memory - peak_memory_used, 0) AS spare_memory",
    )


def vm_tag_usage(spark: SparkSession, source: str) -> DataFrame:
    """Count current VMs and sum their memory per tag, for chargeback."""
    vms = read_latest_run(
        Landing(spark, source), VMS.only("power_state", "memory", "vsphere_tags")
    )
    tags = array_distinct(
        from_json(nullif("vsphere_tags", lit(NO_TAGS)), "array<string>")
    )
    return (
        vms.withColumn("tag", explode_outer(tags))
        .fillna({"tag": NO_TAGS})
        .groupBy("tag")
        .agg(
            count("*").alias("vms"),
            expr(f"count_if({POWERED_ON}) AS powered_on"),
            total("memory").alias("memory_gb"),
        )
    )


def vm_address_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate names, IP addresses and MAC addresses among current VMs."""
    vms = read_latest_run(
        Landing(spark, source), VMS.only("vm_name", "guest_ip_address", "mac_address")
    )
    identifiers = vms.select(
        "resource_id",
        machine_key("vm_name").alias("name"),
        folded("guest_ip_address").alias("ip"),
        folded("mac_address").alias("mac"),
    ).unpivot("resource_id", None, "value_kind", "shared_value")
    return (
        identifiers.filter("shared_value NOT IN ('', 'none')")
        .groupBy("value_kind", "shared_value")
        .agg(
            count("*").alias("vms"),
            F.min("resource_id").alias("first_resource_id"),
            F.max("resource_id").alias("last_resource_id"),
        )
        .filter("vms > 1")
    )


def middleware_host_match(spark: SparkSession, source: str) -> DataFrame:
    """Classify middleware by whether it runs on a VM, registered hardware or an unknown machine."""
    landing = Landing(spark, source)
    vm_counts = (
        read_latest_run(landing, VMS.only("vm_name"))
        .groupBy(machine_key("vm_name").alias("machine"))
        .agg(count("*").alias("vms"), F.min("resource_id").alias("vm_resource_id"))
    )
    hardware_counts = (
        read_asset_rows(landing, HARDWARE)
        .groupBy(machine_key("cs_name").alias("machine"))
        .agg(count_distinct("asset_id").alias("assets"))
    )
    middleware = read_asset_rows(landing, MIDDLEWARE).withColumn(
        "machine", machine_key("ss_name")
    )
    return join_summary(
        middleware, vm_counts.join(hardware_counts, "machine", "full"), "machine"
    ).selectExpr(
        "asset_id",
        "ss_product",
        "ss_name",
        "zeroifnull(vms) AS vm_matches",
        "vm_resource_id",
        "zeroifnull(assets) AS hardware_matches",
        "CASE WHEN vms > 0 THEN 'virtual' WHEN assets > 0 THEN 'physical' ELSE 'unknown' END AS runs_on",
    )


def machine_source_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Flag the sources that list each machine, to find unregistered machines and stale records of retired ones."""
    landing = Landing(spark, source)
    sources = {
        "in_vms": (read_all_runs(landing, VMS.only("vm_name")), "vm_name"),
        "in_hosts": (read_all_runs(landing, HOSTS.only("name")), "name"),
        "in_hardware": (
            read_asset_rows(landing, HARDWARE).filter("cs_type = 'server'"),
            "cs_name",
        ),
        "in_databases": (read_asset_rows(landing, DATABASES), "host_name"),
        "in_san": (read_storage_records(landing, SERVER_VIEW), SERVER_VIEW.key),
        "in_client_export": (client_rows(landing.payloads("export_files")), "client"),
        "in_backup_log": (landing.table("backup_log"), "client_name"),
    }
    occurrences = union_by_name(
        df.select(
            machine_key(name_column).alias("machine_key"),
            lit(1 << bit).alias("source_bit"),
        )
        for bit, (df, name_column) in enumerate(sources.values())
    )
    machines = occurrences.groupBy("machine_key").agg(
        bit_or("source_bit").alias("source_bits")
    )
    return machines.filter("machine_key IS NOT NULL").selectExpr(
        "machine_key",
        *(
            f"bit_get(source_bits, {bit}) = 1 AS {flag}"
            for bit, flag in enumerate(sources)
        ),
        "bit_count(source_bits) AS sources",
    )
