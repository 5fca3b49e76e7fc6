"""Materialize intermediate results in the cluster's shared checkpoint directory, where they survive executor loss.

Only directories that this module created during the current run are ever deleted.
"""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from rackledger.errors import LoadError
from rackledger.filesystem import Location
from rackledger.session import run_in_parallel, write_with_metrics

_FOLDER_LOCK = threading.Lock()
_FOLDERS: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()
_SCOPE: ContextVar[list[DataFrame]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a session on one machine may leave it unset."""
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if not sc.master.startswith("local"):
                raise LoadError(
                    "set spark.checkpoint.dir to a folder that all executors can reach"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="rackledger-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/rackledger-{spark.sparkContext.applicationId}/{label}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and return a DataFrame backed by Parquet files on shared storage.

    This truncates the lineage like ``checkpoint()``, but downstream steps can also prune columns and are planned
    with the actual size, whereas the estimate a checkpoint inherits grows with every join in a loop.
    """
    folder = Location(rows.sparkSession, new_scratch_path(rows.sparkSession, "rows"))
    rows.write.parquet(folder.path)
    return _read_materialized(rows, folder)


def materialize_ranges(
    rows: DataFrame, keys: Sequence[str], num_partitions: int, rows_per_file: int
) -> list[DataFrame]:
    """Materialize ``rows`` as up to ``num_partitions`` range partitions of similar row count, ordered by ``keys``.

    Each partition has its own directory, so it can be read and released without touching the others' files.
    """
    spark = rows.sparkSession
    folder = Location(spark, new_scratch_path(spark, "ranges"))
    partitioned_df = rows.repartitionByRange(num_partitions, *keys).selectExpr(
        "*", "spark_partition_id() AS _range"
    )
    writer = partitioned_df.sortWithinPartitions("_range", *keys).write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.partitionBy("_range").parquet(folder.path)
    written_names = set(folder.names())
    partition_dirs = (
        name for i in range(num_partitions) if (name := f"_range={i}") in written_names
    )
    return [_read_materialized(rows, folder / name) for name in partition_dirs]


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames in parallel."""
    return run_in_parallel(
        dfs[0].sparkSession, [partial(materialize, df) for df in dfs]
    )


def materialize_with(rows: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame followed by the value of each aggregate, without an extra Spark job."""
    return write_with_metrics(materialize, rows, *aggregates)


def materialize_with_cleanup(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and release any intermediate results it materialized."""
    with scratch_scope():
        materialized_df = materialize(build())
        _SCOPE.get().remove(materialized_df)
    _SCOPE.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files behind :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _FOLDERS.pop(df, None):
            folder.delete()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, call :func:`release` on every DataFrame materialized within the block."""
    materialized_dfs = []
    token = _SCOPE.set(materialized_dfs)
    try:
        yield
    finally:
        _SCOPE.reset(token)
        release(*materialized_dfs)


def _read_materialized(rows: DataFrame, folder: Location) -> DataFrame:
    """Read back the new directory that ``rows`` was just written to, and register it for cleanup by :func:`release`."""
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _FOLDERS[materialized_df] = folder
    _SCOPE.get([]).append(materialized_df)
    return materialized_df
