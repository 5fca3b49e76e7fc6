"""Read tables from a corpus directory and draw samples for model fitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from rackledger.filesystem import Location

_STORED_BYTES_PER_TASK = 256 * 1024
_SMALL_FILE_BYTES = 64 * 1024 * 1024


def has_table(spark: SparkSession, source: str, name: str) -> bool:
    return (Location(spark, source) / f"{name}.parquet").exists()


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``NAME.parquet`` under ``source``.

    A single small file is repartitioned, since it would otherwise be processed by one task and leave other cores idle.
    """
    location = Location(spark, source) / f"{name}.parquet"
    df = spark.read.parquet(location.path)
    stored_bytes = location.size()
    num_partitions = min(
        spark.sparkContext.defaultParallelism, stored_bytes // _STORED_BYTES_PER_TASK
    )
    if (
        num_partitions > 1
        and stored_bytes <= _SMALL_FILE_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions)
    return df


def bounded_sample(df: DataFrame, max_rows: int, seed: int) -> DataFrame:
    """Sample up to ``max_rows`` rows by a seeded hash of their values, independent of row order and partitioning.

    Rows are counted and prefiltered, so only about twice the sample size is sorted, regardless of the number of tasks.
    """
    row_hash = xxhash64(lit(seed), *df.columns)
    candidates_df = df.filter(pmod(row_hash, lit(max(df.count(), 1))) < 2 * max_rows)
    return candidates_df.orderBy(row_hash, *df.columns).limit(max_rows)
