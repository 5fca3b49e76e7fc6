"""Lifecycle reports: software end of support, hardware end of life and host certificate expiry."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    date_diff,
    expr,
    isnotnull,
    least,
    lit,
    lower,
    split,
    struct,
    to_date,
    trim,
    trunc,
    when,
)

from rackledger.defaults import REPORT_DATE
from rackledger.functions.dates import parse_utc_time
from rackledger.functions.numbers import total
from rackledger.functions.text import app_key, folded, machine_key, short_version
from rackledger.loaders.assets import (
    APPLICATIONS,
    DATABASES,
    HARDWARE,
    MIDDLEWARE,
    read_asset_rows,
)
from rackledger.loaders.books import catalog_rows
from rackledger.loaders.inventory import (
    read_latest_run,
    get_latest_run_date,
    read_runs_for_dates,
)
from rackledger.loaders.inventory_columns import HOSTS, VMS
from rackledger.operators.chains import traverse_parent_chains
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary
from rackledger.operators.ordered import rank_by_count
from rackledger.scratch import materialize, materialize_all
from rackledger.sources.landing import Landing

# Support that expires within this many days is reported as "ending".
EXPIRY_WARNING_DAYS = 365

# The layers of a VM's stack. If several reach end of life on the same date, the one listed first is reported.
STACK_LAYERS = ("hardware", "os", "database", "middleware")

_BEFORE_SPACE_OR_DOT = "(?=[ .])"
_RELEASE_KEYS = ["product_key", "short_version"]
_SUPPORT_COLUMNS = ["end_of_support", "days_left", "support_state"]


def database_end_of_support(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify the support state of each database's release as ended, ending, supported or unknown."""
    landing = Landing(spark, source)
    databases = _database_support(landing, catalog_rows(landing), as_of)
    return databases.select(
        "asset_id",
        "db_name",
        "app_id",
        "db_product",
        "db_version_short",
        *_SUPPORT_COLUMNS,
    )


def middleware_end_of_support(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Classify the support state of each middleware asset's release, using the same rules as for databases."""
    landing = Landing(spark, source)
    middleware = _middleware_support(landing, catalog_rows(landing), as_of)
    return middleware.select(
        "asset_id",
        "ss_name",
        "app_id",
        "ss_product",
        "ss_version_short",
        *_SUPPORT_COLUMNS,
    )


def database_upgrade_paths(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find the first supported release in the catalog's successor chain for each unsupported database."""
    landing = Landing(spark, source)
    catalog = materialize(catalog_rows(landing))
    is_supported = coalesce(col("end_of_support") >= as_of, lit(False))
    nodes = _aggregate_releases(catalog).select(
        struct(*_RELEASE_KEYS).alias("node"),
        when(
            ~is_supported, expr("struct(product_key, next_version AS short_version)")
        ).alias("parent"),
        when(is_supported, struct("short_version", "end_of_support")).alias("label"),
        lit(0).alias("weight"),
    )
    upgrade_targets = (
        traverse_parent_chains(nodes)
        .filter("last_label IS NOT NULL")
        .selectExpr(
            "node.*",
            "last_label.short_version AS target_version",
            "last_label.end_of_support AS target_end_of_support",
            "int(length - 1) AS upgrades",
        )
    )
    databases = _database_support(landing, catalog, as_of)
    unsupported = databases.filter("support_state = 'ended'")
    upgrade_candidates = unsupported.select(
        "asset_id", "db_product", "db_version_short", *_RELEASE_KEYS
    )
    return join_summary(upgrade_candidates, upgrade_targets, _RELEASE_KEYS).drop(
        *_RELEASE_KEYS
    )


def vm_os_end_of_support(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Match each current VM's free-text OS name to a catalog release and flag whether support has ended."""
    landing = Landing(spark, source)
    vms = read_latest_run(
        landing, VMS.only("vm_name", "app_id", "operating_system")
    ).drop("run_date")
    return with_os_support(vms, catalog_rows(landing), as_of)


def vm_stack_end_of_life(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report which layer of each current VM reaches end of life first: host hardware, OS, database or middleware.

    Assets are joined by machine name, and each layer takes the earliest end date of its assets. A layer with no date
    is null and is excluded from both ``first_layer`` and ``ended_layers``.
    """
    landing = Landing(spark, source)
    catalog = materialize(catalog_rows(landing))
    vms = read_latest_run(
        landing, VMS.only("vm_name", "app_id", "operating_system", "current_host")
    )
    join_keys = {
        "guest": machine_key("vm_name"),
        "machine": machine_key("current_host"),
    }
    os_eol = (
        with_os_support(vms, catalog, as_of)
        .withColumnRenamed("end_of_support", "os_ends")
        .withColumns(join_keys)
    )
    software_dfs = [
        _database_support(landing, catalog, as_of).selectExpr(
            "host_name AS name", "end_of_support AS database"
        ),
        _middleware_support(landing, catalog, as_of).selectExpr(
            "ss_name AS name", "end_of_support AS middleware"
        ),
    ]
    software_eol = (
        union_by_name(software_dfs)
        .groupBy(machine_key("name").alias("guest"))
        .agg(
            F.min("database").alias("database_ends"),
            F.min("middleware").alias("middleware_ends"),
        )
    )
    hardware_eol = _server_expiries(landing).selectExpr(
        "machine", "expiry AS hardware_ends"
    )

    end_dates = {layer: col(f"{layer}_ends") for layer in STACK_LAYERS}
    earliest_end = least(*end_dates.values())
    return join_summary(
        join_summary(os_eol, software_eol, "guest"), hardware_eol, "machine"
    ).select(
        "resource_id",
        "vm_name",
        "app_id",
        *end_dates.values(),
        earliest_end.alias("first_end"),
        coalesce(
            *(when(end == earliest_end, layer) for layer, end in end_dates.items())
        ).alias("first_layer"),
        sum(when(end < as_of, 1).otherwise(0) for end in end_dates.values()).alias(
            "ended_layers"
        ),
    )


def app_lifecycle_exposure(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Rank applications by how many of their databases and VMs run unsupported software."""
    landing = Landing(spark, source)
    catalog = materialize(catalog_rows(landing))
    app_key_col = app_key("app_id").alias("app_key")
    registered_apps = read_asset_rows(landing, APPLICATIONS).select(
        app_key_col, lit("register").alias("kind")
    )
    databases = (
        _database_support(landing, catalog, as_of)
        .groupBy(app_key_col, "asset_id")
        .agg(expr("any(support_state = 'ended') AS ended"))
        .selectExpr(
            "app_key", "if(asset_id IS NULL, NULL, 'database') AS kind", "ended"
        )
    )
    vms = with_os_support(
        read_latest_run(landing, VMS.only("app_id", "operating_system")), catalog, as_of
    )
    vms = vms.select(
        app_key_col, lit("vm").alias("kind"), col("support_ended").alias("ended")
    )
    applications = (
        union_by_name([registered_apps, databases, vms])
        .filter("app_key IS NOT NULL")
        .groupBy("app_key")
        .agg(
            expr("count_if(kind = 'register') > 0 AS registered"),
            expr("count_if(kind = 'database') AS databases"),
            expr("count_if(kind = 'database' AND ended) AS ended_databases"),
            expr("count_if(kind = 'vm') AS vms"),
            expr("count_if(kind = 'vm' AND ended) AS ended_vms"),
        )
        .withColumn("exposure", expr("ended_databases + ended_vms"))
    )
    return rank_by_count(materialize(applications), "exposure", "exposure_rank").drop(
        "exposure"
    )


def hardware_expiry_plan(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate asset count and cost by hardware type and assumed expiry quarter, with running totals."""
    quarter = trunc(to_date("assumed_hw_expiration_date"), "quarter")
    quarterly_totals = (
        read_asset_rows(Landing(spark, source), HARDWARE)
        .distinct()
        .groupBy("cs_type", quarter.alias("expiry_quarter"))
        .agg(count("*").alias("assets"), total("cost").alias("cost"))
    )
    # Assets with no expiry date sort first and are excluded from the sums, so their running totals are null.
    window = Window.partitionBy("cs_type").orderBy("expiry_quarter")
    has_expiry = col("expiry_quarter").isNotNull()
    return quarterly_totals.withColumns(
        {
            f"{name}_to_date": F.sum(when(has_expiry, col(name))).over(window)
            for name in ("assets", "cost")
        }
    )


def host_certificate_expiry(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report each current host's certificate expiry date, days remaining and VM count."""
    cert_end_date = to_date(parse_utc_time(col("cert_end")))
    return _hosts_with_vm_counts(Landing(spark, source), "cert_end").select(
        "resource_id",
        "name",
        "cluster",
        cert_end_date.alias("cert_end_date"),
        date_diff(cert_end_date, lit(as_of)).alias("days_left"),
        "vms",
    )


def host_hardware_expiry(
    spark: SparkSession, source: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report each current host's assumed hardware expiry date and the number of VMs to migrate.

    Hosts are joined to the hardware register by name. If several records match, the earliest expiry is used.
    """
    landing = Landing(spark, source)
    registered_servers = _server_expiries(landing).withColumn("registered", lit(True))
    return join_summary(
        _hosts_with_vm_counts(landing), registered_servers, "machine"
    ).select(
        "resource_id",
        "name",
        "cluster",
        isnotnull("registered").alias("registered"),
        col("expiry").alias("expiry_date"),
        date_diff("expiry", lit(as_of)).alias("days_left"),
        "vms",
    )


def with_software_support(
    software: DataFrame,
    catalog: DataFrame,
    product_col: str,
    version_col: str,
    as_of: date,
) -> DataFrame:
    """Add ``end_of_support``, ``days_left`` and ``support_state`` by joining the catalog on product and short version.

    Product matching ignores case and surrounding spaces. The catalog is aggregated to one row per release, so the
    join never fans out.
    """
    keyed_software = software.withColumns(
        {"product_key": folded(product_col), "short_version": col(version_col)}
    )
    days_left = date_diff("end_of_support", lit(as_of))
    support_state = (
        when(days_left < 0, "ended")
        .when(days_left <= EXPIRY_WARNING_DAYS, "ending")
        .when(days_left > EXPIRY_WARNING_DAYS, "supported")
        .otherwise("unknown")
    )
    joined = join_summary(
        keyed_software, _aggregate_releases(catalog).drop("next_version"), _RELEASE_KEYS
    )
    return joined.withColumns({"days_left": days_left, "support_state": support_state})


def with_os_support(vms: DataFrame, catalog: DataFrame, as_of: date) -> DataFrame:
    """Add ``release`` and its support status using a longest-prefix match on ``operating_system``.

    The prefix must be followed by a space, a dot or the end of the string. Each distinct OS name is expanded into
    prefixes at those boundaries and equi-joined to the releases, avoiding a cross join with the catalog.
    """
    release_name = lower(concat(trim("product"), lit(" "), "short_version"))
    releases = catalog.groupBy(release_name.alias("release")).agg(
        F.max("end_of_support").alias("end_of_support")
    )
    vms, releases = materialize_all(vms, releases)
    # A prefix with more tokens than any release name cannot match.
    max_tokens = (
        releases.agg(F.max(array_size(split("release", _BEFORE_SPACE_OR_DOT)))).first()[
            0
        ]
        or 1
    )
    os_names = vms.select("operating_system").distinct()
    prefixes = (
        os_names.withColumn(
            "pieces", split(lower("operating_system"), _BEFORE_SPACE_OR_DOT)
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least(array_size(pieces), {max_tokens}))) AS taken",
        )
        .selectExpr(
            "operating_system", "array_join(slice(pieces, 1, taken), '') AS release"
        )
    )
    # Prefixes of the same string sort by length, so max() selects the longest match.
    longest_matches = (
        join_summary(prefixes, releases, "release", "inner")
        .groupBy("operating_system")
        .agg(F.max(struct("release", "end_of_support")).alias("longest"))
        .select("operating_system", "longest.*")
    )
    joined = join_summary(vms, longest_matches, "operating_system")
    return joined.withColumn("support_ended", col("end_of_support") < as_of)


def _database_support(landing: Landing, catalog: DataFrame, as_of: date) -> DataFrame:
    return with_software_support(
        read_asset_rows(landing, DATABASES),
        catalog,
        "db_product",
        "db_version_short",
        as_of,
    )


def _middleware_support(landing: Landing, catalog: DataFrame, as_of: date) -> DataFrame:
    middleware = read_asset_rows(landing, MIDDLEWARE).withColumn(
        "ss_version_short", short_version("ss_version")
    )
    return with_software_support(
        middleware, catalog, "ss_product", "ss_version_short", as_of
    )


def _server_expiries(landing: Landing) -> DataFrame:
    """Return the earliest assumed ``expiry`` for each registered server, keyed by ``machine``."""
    return (
        read_asset_rows(landing, HARDWARE)
        .filter("cs_type = 'server'")
        .groupBy(machine_key("cs_name").alias("machine"))
        .agg(to_date(F.min("assumed_hw_expiration_date")).alias("expiry"))
    )


def _hosts_with_vm_counts(landing: Landing, *columns: str) -> DataFrame:
    """Return the current hosts with their ``machine`` key and VM count (``vms``) from the same run."""
    run_dates = [get_latest_run_date(landing, HOSTS)]
    hosts = read_runs_for_dates(
        landing, HOSTS.only("name", "cluster", *columns), run_dates
    )
    vms = read_runs_for_dates(landing, VMS.only("current_host"), run_dates)
    vm_counts = vms.groupBy(machine_key("current_host").alias("machine")).agg(
        count("*").alias("vms")
    )
    return join_summary(
        hosts.withColumn("machine", machine_key("name")), vm_counts, "machine"
    ).fillna({"vms": 0})


def _aggregate_releases(catalog: DataFrame) -> DataFrame:
    """Return one row per product and short version, with its latest ``end_of_support`` and its ``next_version``."""
    latest_first = (
        "struct(end_of_support IS NULL, -unix_date(end_of_support), successor)"
    )
    return (
        catalog.filter("product IS NOT NULL AND short_version IS NOT NULL")
        .groupBy(folded("product").alias("product_key"), "short_version")
        .agg(
            F.max("end_of_support").alias("end_of_support"),
            expr(
                f"min_by(successor, {latest_first}) FILTER (WHERE successor IS NOT NULL) AS next_version"
            ),
        )
    )
