"""Landing zone for raw inputs, with one Parquet file or directory named ``NAME.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rackledger.errors import SchemaError
from rackledger.filesystem import Location
from rackledger.operators.columns import project_columns

_REPLY_FIELDS_DDL = "fetched_at timestamp_ntz, http_status int, body string"
_WORKBOOK_SCHEMA = (
    "file_id bigint, file_name string, modified_at timestamp_ntz, file_bytes binary"
)

SCHEMAS = {
    "resource_pages": (
        f"reply_id bigint, site_id bigint, run_date date, resource_kind string, page_no int, {_REPLY_FIELDS_DDL}"
    ),
    "resource_replies": (
        f"reply_id bigint, run_date date, resource_id string, endpoint string, {_REPLY_FIELDS_DDL}, error_text string"
    ),
    "view_pages": f"reply_id bigint, site_id bigint, view_name string, page_no int, {_REPLY_FIELDS_DDL}",
    "san_pages": f"reply_id bigint, site_id bigint, endpoint string, page_no int, {_REPLY_FIELDS_DDL}",
    "san_master": (
        "storage_group_name string, server_name string, system_display_name string, app_id string, "
        "application_name string, total_size_tb double, used_tb double"
    ),
    "nas_master": "share_path string, app_id string, frame_name string",
    "export_files": (
        "file_id bigint, export_kind string, file_name string, modified_at timestamp_ntz, file_text string"
    ),
    "storage_books": _WORKBOOK_SCHEMA,
    "lifecycle_books": _WORKBOOK_SCHEMA,
    "backup_servers": "server_name string, server_list string",
    "backup_replies": f"reply_id bigint, request_kind string, request_key string, pass_no int, {_REPLY_FIELDS_DDL}",
    "backup_log": (
        "job_id bigint, server_name string, client_name string, policy_name string, backup_level string, "
        "parent_job_id bigint, job_status string, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "size_bytes bigint, file_count bigint, error_text string, reported_at timestamp_ntz"
    ),
}

# Maps a stored type to another declared type that the Parquet reader can convert it to.
_COMPATIBLE_TYPES = {"int": "bigint", "float": "double", "timestamp": "timestamp_ntz"}

# Payloads are highly compressed, so decoding this many stored bytes justifies a separate task.
_PAYLOAD_BYTES_PER_TASK = 256 * 1024

# Above this many stored bytes per core, the scan has enough row groups to keep all cores busy.
_SCAN_BYTES_PER_CORE = 32 * 1024 * 1024


class Landing:
    """Reads landing tables using their declared schemas."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.folder = Location(spark, source)

    def location(self, table_name: str) -> Location:
        return self.folder / f"{table_name}.parquet"

    def table(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            self.location(table_name).path
        )

    def payloads(self, table_name: str) -> DataFrame:
        """Read a table of replies or files, partitioned for parallel decoding.

        Spark sizes scan tasks by stored bytes, which leaves most cores idle on a medium-sized payload
        table. Such tables are repartitioned evenly. Large tables are decoded without a shuffle.
        """
        return self._spread(self.table(table_name), table_name)

    def stream(self, table_name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream."""
        reader = self.spark.readStream.schema(SCHEMAS[table_name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{self.folder.path}/{{{table_name}.parquet}}")

    def payload_stream(
        self, table_name: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table with :meth:`stream` and repartition it as in :meth:`payloads`."""
        return self._spread(self.stream(table_name, files_per_batch), table_name)

    def append(self, table_name: str, df: DataFrame) -> None:
        """Conform rows to the table's declared schema and append them as new files."""
        schema = StructType.fromDDL(SCHEMAS[table_name])
        project_columns(df, schema.names).to(schema).write.mode("append").parquet(
            self.location(table_name).path
        )

    def check(self, table_name: str) -> None:
        """Raise a :class:`SchemaError` unless the table has every declared column with a compatible type.

        Reading with a declared schema alone would silently fill missing columns with nulls.
        """
        location = self.location(table_name)
        if not location.exists():
            raise SchemaError(
                f"the table {table_name} is absent from {self.folder.path}"
            )
        dtypes = self.spark.read.parquet(location.path).dtypes
        available_fields = {f"{field}:{data_type}" for field, data_type in dtypes}
        available_fields |= {
            f"{field}:{_COMPATIBLE_TYPES.get(data_type)}" for field, data_type in dtypes
        }
        expected_fields = [
            field.simpleString() for field in StructType.fromDDL(SCHEMAS[table_name])
        ]
        missing_fields = [
            field for field in expected_fields if field not in available_fields
        ]
        if missing_fields:
            raise SchemaError(
                f"the table {table_name} lacks {', '.join(missing_fields)}"
            )

    def _spread(self, df: DataFrame, table_name: str) -> DataFrame:
        stored_bytes = self.location(table_name).size()
        num_cores = self.spark.sparkContext.defaultParallelism
        num_partitions = min(num_cores, stored_bytes // _PAYLOAD_BYTES_PER_TASK)
        if num_partitions < 2 or stored_bytes > num_cores * _SCAN_BYTES_PER_CORE:
            return df
        return df.repartition(num_partitions)
