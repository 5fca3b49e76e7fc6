"""Storage usage by application, host, array model, cluster and folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    regexp_extract_all,
    rtrim,
    upper,
)

from rackledger.functions.numbers import BYTES_PER_TB, to_double, total
from rackledger.functions.text import app_key, null_if_empty, tokens
from rackledger.loaders.books import array_rows
from rackledger.loaders.inventory import read_latest_run
from rackledger.loaders.inventory_columns import HOSTS, VMS
from rackledger.loaders.nas import parse_share_records
from rackledger.loaders.san import (
    GROUP_VIEW,
    SAN_LOOKUP_KEY,
    read_storage_records,
    count_report_rows,
)
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary
from rackledger.operators.rows import explode_tokens
from rackledger.sources.landing import Landing

UNASSIGNED = "UNASSIGNED"


def app_storage_footprint(spark: SparkSession, source: str) -> DataFrame:
    """Allocate used NAS, SAN and guest disk storage to applications.

    Shared storage is split equally among its applications, so each column sums to its source's total.
    """
    landing = Landing(spark, source)
    shares = parse_share_records(landing.payloads("export_files"))
    labelled = shares.filter("own_app_ids IS NOT NULL")
    labelled = labelled.withColumn("apps", array_distinct(tokens(upper("own_app_ids"))))
    unlabelled = shares.filter("own_app_ids IS NULL").selectExpr(
        "share_path", "used_tb AS nas_tb"
    )
    san_groups = read_storage_records(landing, GROUP_VIEW).withColumn(
        "san_tb", col("used_bytes") / BYTES_PER_TB
    )
    vms = read_latest_run(landing, VMS.only("app_id", "disk_utilization_tb"))
    allocations = [
        labelled.selectExpr(
            "explode_outer(apps) AS app_key",
            "used_tb / greatest(size(apps), 1) AS nas_tb",
        ),
        _allocate_size_to_apps(
            unlabelled,
            explode_tokens(landing.table("nas_master"), "app_id"),
            "share_path",
            "nas_tb",
        ),
        _allocate_size_to_apps(
            san_groups, landing.table("san_master"), GROUP_VIEW.key, "san_tb"
        ),
        vms.select(
            app_key("app_id").alias("app_key"),
            col("disk_utilization_tb").alias("vm_tb"),
        ),
    ]
    return (
        union_by_name(allocations)
        .fillna({"app_key": UNASSIGNED})
        .groupBy("app_key")
        .agg(
            *(
                total(size_column).alias(size_column)
                for size_column in ("nas_tb", "san_tb", "vm_tb")
            )
        )
        .withColumn("total_tb", expr("nas_tb + san_tb + vm_tb"))
    )


def host_san_storage(spark: SparkSession, source: str) -> DataFrame:
    """Join current hosts to SAN storage, matching the host's short name to the storage display name.

    The SAN report repeats sizes across rows, so each host gets the maximum rather than the sum.
    """
    landing = Landing(spark, source)
    storage = (
        count_report_rows(landing)
        .groupBy(null_if_empty(lower(rtrim(SAN_LOOKUP_KEY))).alias("system"))
        .agg(
            F.sum("copies").alias("san_rows"),
            count_distinct("storage_group_name").alias("storage_groups"),
            count_distinct("app_id").alias("applications"),
            F.max("total_size_tb").alias("largest_total_tb"),
            F.max("used_tb").alias("largest_used_tb"),
        )
    )
    hosts = read_latest_run(landing, HOSTS.only("sd_name", "cluster"))
    joined = join_summary(
        hosts.withColumn("system", lower(rtrim("sd_name"))), storage, "system"
    )
    return joined.drop("run_date", "system").fillna(
        0, ["san_rows", "storage_groups", "applications"]
    )


def storage_array_density(
    spark: SparkSession, source: str, full_share: float = 0.85
) -> DataFrame:
    """Compare in-service array models by utilization and capacity per rack unit.

    Duplicate rows within a workbook are counted once. Density includes only the arrays that report
    both capacity and height.
    """
    arrays = array_rows(Landing(spark, source)).filter("in_service").distinct()
    with_height = arrays.withColumn("height", to_double(col("rack_units")))
    is_measured = "height > 0 AND usable_tb IS NOT NULL"
    return with_height.groupBy("model").agg(
        count("*").alias("arrays"),
        count_if(col("used_tb") >= col("usable_tb") * full_share).alias(
            "nearly_full_arrays"
        ),
        total("usable_tb").alias("usable_tb"),
        total("used_tb").alias("used_tb"),
        expr(
            f"sum(if({is_measured}, usable_tb, NULL)) / sum(if({is_measured}, height, NULL))"
        ).alias("tb_per_rack_unit"),
    )


def nas_capacity_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate NAS capacity per cluster and frame, per cluster and overall, counting each share once."""
    landing = Landing(spark, source)
    frames = (
        landing.table("nas_master")
        .groupBy("share_path")
        .agg(F.min("frame_name").alias("frame_name"))
    )
    measures = ("shares", "allocated_tb", "used_tb", "overfull_shares")
    shares = join_summary(
        parse_share_records(landing.payloads("export_files")), frames, "share_path"
    ).withColumns(
        {"shares": lit(1), "overfull_shares": expr("int(used_tb > allocated_tb)")}
    )
    sums = [total(measure).alias(measure) for measure in measures]
    # Derive the coarser grains from the frame totals, because ROLLUP would expand every share into three rows.
    by_frame = shares.groupBy("cluster", "frame_name").agg(*sums)
    grains = {
        "frame": by_frame,
        "cluster": by_frame.groupBy("cluster").agg(*sums),
        "total": by_frame.agg(*sums),
    }
    return union_by_name(
        df.select(lit(grain).alias("grain"), "*") for grain, df in grains.items()
    )


def nas_folder_usage(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate the used size of shares at every level of the folder tree."""
    shares = parse_share_records(Landing(spark, source).payloads("export_files"))
    paths = shares.select(
        regexp_extract_all("share_path", lit("[^/]+"), 0).alias("segments"), "used_tb"
    )
    levels = paths.selectExpr(
        "*", "posexplode(segments) AS (level, segment)"
    ).selectExpr(
        "'/' || array_join(slice(segments, 1, level + 1), '/') AS folder",
        "level + 1 AS depth",
        "level + 1 = size(segments) AS is_own",
        "used_tb",
    )
    return levels.groupBy("folder", "depth").agg(
        count("*").alias("shares"),
        count_if("is_own").alias("own_shares"),
        total("used_tb").alias("used_tb"),
    )


def approx_heavy_nas_clients(
    spark: SparkSession, source: str, min_percent: float = 1.0
) -> DataFrame:
    """Find the clients that account for at least ``min_percent`` of all NAS share mounts.

    Counts are exact. Partial aggregation reduces heavy hitters to one row per task before the shuffle,
    so no sketch is needed.
    """
    shares = parse_share_records(Landing(spark, source).payloads("export_files"))
    mounts = shares.select(explode(tokens("clients")).alias("client"))
    mount_counts = mounts.groupBy("client").agg(count("*").alias("mounts"))
    with_total = mount_counts.withColumn(
        "total_mounts", mount_counts.agg(F.sum("mounts")).scalar()
    )
    return with_total.filter(col("mounts") * 100 >= col("total_mounts") * min_percent)


def _allocate_size_to_apps(
    df: DataFrame, master: DataFrame, join_key: str, size_column: str
) -> DataFrame:
    """Sum ``size_column`` per key and split it equally among the key's distinct applications in ``master``."""
    owners = (
        master.select(join_key, app_key("app_id").alias("app_key"))
        .filter("app_key IS NOT NULL")
        .distinct()
    )
    sizes = df.groupBy(join_key).agg(F.sum(size_column).alias(size_column))
    with_owner_count = join_summary(
        sizes, owners.groupBy(join_key).count(), join_key, match_nulls=True
    )
    assigned = join_summary(
        owners, with_owner_count, join_key, "inner", match_nulls=True
    )
    unassigned = with_owner_count.filter("count IS NULL").select(size_column)
    return union_by_name(
        [
            assigned.selectExpr("app_key", f"{size_column} / count AS {size_column}"),
            unassigned,
        ]
    )
