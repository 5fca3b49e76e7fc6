"""Loader for the NAS file share report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    exists,
    inline,
    struct,
    when,
)

from rackledger.errors import UnknownUnitError
from rackledger.functions.numbers import is_number, round_exact, size_to_tb, unit_in_tb
from rackledger.operators.joins import lookup_join
from rackledger.operators.rows import explode_tokens
from rackledger.scratch import materialize
from rackledger.sinks.warehouse import Warehouse
from rackledger.sinks.writers import rejects, write_inferred
from rackledger.sources.cells import CellSpec, read_cells
from rackledger.sources.delimited import parse_export_records
from rackledger.sources.dropped import read_exports
from rackledger.sources.landing import Landing

# Maps each share column to its header in the export files.
SHARE_CELLS = {
    "share_path": CellSpec("Path"),
    "allocated_size": CellSpec("Allocated Size"),
    "allocated_unit": CellSpec("Allocated Unit"),
    "used_size": CellSpec("Used Size"),
    "used_unit": CellSpec("Used Unit"),
    "own_app_ids": CellSpec("APP-IDs from Share Descriptions"),
    "clients": CellSpec("Clients"),
    "cluster": CellSpec("Cluster"),
}
REQUIRED_SHARE_HEADERS = tuple(spec.header_name for spec in SHARE_CELLS.values())


def nas_report(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    strict: bool = False,
    require_units: bool = False,
    files: str | None = None,
) -> DataFrame:
    """Load the file shares: one row per share, application and client, with sizes in TB.

    Sizes repeat on each row of a share, so they must not be summed. Invalid sizes are reported and stored
    as null. ``strict`` fails the load on unknown units; ``require_units`` fails it on unknown or missing units.
    ``files`` is a directory or glob pattern of exports of any size to read instead of those in the landing zone.
    """
    landing = Landing(spark, source)
    warehouse = Warehouse(spark, target, guarded=strict)
    exports = read_exports(landing, "nas", files)
    warehouse.report(
        "nas_report_incomplete_files", exports.lacking(REQUIRED_SHARE_HEADERS)
    )
    shares = materialize(_parse_share_cells(exports.records))
    warehouse.report("nas_report_unreadable_sizes", find_invalid_sizes(shares))
    if strict or require_units:
        _check_units(shares, require_units)
    report_df = build_share_report(shares, landing.table("nas_master")).drop("file_id")
    return write_inferred(
        warehouse.table("nas_report"),
        warehouse.snapshot("nas_report").replace(report_df),
    )


def parse_share_records(files: DataFrame) -> DataFrame:
    """Parse share exports into one row per record, with :data:`SHARE_CELLS` as strings and unrounded sizes in TB."""
    return _parse_share_cells(parse_export_records(files, "nas"))


def build_share_report(shares: DataFrame, master: DataFrame) -> DataFrame:
    """Join shares to the master sheet and explode their application and client lists.

    A share's own application IDs take precedence over the master sheet's, even if they contain only spaces.
    """
    rounded = shares.select(
        "file_id",
        "share_path",
        round_exact(col("allocated_tb")).alias("allocated_tb"),
        round_exact(col("used_tb")).alias("used_tb"),
        col("clients").alias("client"),
        "cluster",
        "own_app_ids",
    )
    joined = lookup_join(
        rounded, master.select("share_path", "frame_name", "app_id"), "share_path"
    )
    with_app_ids = joined.withColumn("app_id", coalesce("own_app_ids", "app_id")).drop(
        "own_app_ids"
    )
    return explode_tokens(explode_tokens(with_app_ids, "app_id"), "client")


def find_invalid_sizes(shares: DataFrame) -> DataFrame:
    """Return one row for each non-numeric size and each unknown unit."""
    sizes = {name: col(name) for name in ("allocated_size", "used_size")}
    units = {name: col(name) for name in ("allocated_unit", "used_unit")}
    invalid_sizes = {name: when(~is_number(size), size) for name, size in sizes.items()}
    invalid_units = {
        name: when(unit_in_tb(unit).isNull(), unit) for name, unit in units.items()
    }
    errors = concat(
        rejects(invalid_sizes, "not_a_number"), rejects(invalid_units, "unknown_unit")
    )
    return shares.select("file_id", "share_path", inline(errors))


def _parse_share_cells(records: DataFrame) -> DataFrame:
    sizes = {
        "allocated_tb": size_to_tb(col("allocated_size"), col("allocated_unit")),
        "used_tb": size_to_tb(col("used_size"), col("used_unit")),
    }
    return records.select("file_id", *read_cells(SHARE_CELLS)).withColumns(sizes)


def _check_units(shares: DataFrame, required: bool) -> None:
    units = array("allocated_unit", "used_unit")
    units_to_check = units if required else array_compact(units)
    invalid_df = shares.filter(
        exists(units_to_check, lambda unit: unit_in_tb(unit).isNull())
    )
    invalid_count, sample = invalid_df.agg(
        count("*"), F.max(struct("file_id", "allocated_unit", "used_unit"))
    ).first()
    if invalid_count:
        example = f"{sample.allocated_unit!r} and {sample.used_unit!r} in file {sample.file_id}"
        raise UnknownUnitError(
            f"{invalid_count} shares have a missing or unknown size unit, such as {example}",
            invalid_count,
        )
