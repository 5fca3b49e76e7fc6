"""Bucketed Spark catalog tables with enforced ``varchar`` widths.

Spark enforces ``varchar`` widths and bucketing on every insert. Two tables with the same bucket count join on their
bucket keys without a shuffle, and a point lookup scans only one bucket's files.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rackledger.errors import LoadError
from rackledger.filesystem import Location
from rackledger.operators.columns import column, quoted

BYTES_PER_BUCKET = 256 * 1024 * 1024
MIN_BUCKETS, MAX_BUCKETS = 16, 2**16


def choose_bucket_count(size_bytes: int) -> int:
    """Choose a bucket count from the table size. Using a power of two means it rarely changes as the table grows."""
    return min(
        max(1 << (size_bytes // BYTES_PER_BUCKET).bit_length(), MIN_BUCKETS),
        MAX_BUCKETS,
    )


@dataclass(frozen=True)
class CatalogTable:
    """A reference to the table ``database.name`` in the session catalog."""

    spark: SparkSession
    database: str
    name: str

    @property
    def identifier(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        return self.spark.table(self.identifier)

    def widths(self) -> dict[str, int]:
        """Return the declared width of each ``varchar`` column from the catalog."""
        types = {
            row.col_name: row.data_type
            for row in self.spark.sql(f"DESCRIBE {self.identifier}").collect()
        }
        return {
            name: int(types[name].strip("varchar()"))
            for name in types
            if types[name].startswith("varchar(")
        }

    def replace(
        self,
        df: DataFrame,
        folder: Location,
        widths: Mapping[str, int],
        key: str,
        num_buckets: int,
    ) -> None:
        """Replace the table with ``df``, bucketed and sorted by ``key``, using the given ``varchar`` widths.

        Data is written to a staging table in a new subfolder of ``folder`` and swapped in by renaming, so a failed
        load (e.g. a width violation) leaves the old table intact. The swap is not atomic: the table is missing between
        the two renames. Files are never deleted, so replacing a view or a managed table raises ``LoadError``.
        """
        if (
            self.exists()
            and self.spark.catalog.getTable(self.identifier).tableType != "EXTERNAL"
        ):
            raise LoadError(
                f"{self.identifier} is a view or a managed table; drop it or choose another database"
            )
        version = uuid.uuid4().hex
        staging = CatalogTable(self.spark, self.database, f"{self.name}_{version}")
        types = {
            **dict(df.dtypes),
            **{name: f"varchar({width})" for name, width in widths.items()},
        }
        columns_ddl = ", ".join(f"{quoted(name)} {types[name]}" for name in df.columns)
        bloom_filter = quoted(f"parquet.bloom.filter.enabled#{key}")
        escaped_path = (
            (folder / version).absolute().replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"""CREATE TABLE {staging.identifier} ({columns_ddl}) USING parquet
                OPTIONS ({bloom_filter} true, parquet.bloom.filter.adaptive.enabled true)
                CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {num_buckets} BUCKETS
                LOCATION '{escaped_path}'"""
        )
        try:
            # Rebalance to write one file per bucket while still splitting skewed buckets across tasks.
            bucketed_df = df.withColumn(
                "_bucket", pmod(F.hash(column(key)), lit(num_buckets))
            )
            bucketed_df.hint("rebalance", "_bucket").drop("_bucket").write.insertInto(
                staging.identifier
            )
            self._take_over(staging)
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {staging.identifier}")

    def _take_over(self, staging: "CatalogTable") -> None:
        backup = CatalogTable(self.spark, self.database, f"{staging.name}_old")
        if self.exists():
            self._rename_to(backup)
        try:
            staging._rename_to(self)
        finally:
            if backup.exists() and not self.exists():
                backup._rename_to(self)
        self.spark.sql(f"DROP TABLE IF EXISTS {backup.identifier}")

    def _rename_to(self, target: "CatalogTable") -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} RENAME TO {target.identifier}")
