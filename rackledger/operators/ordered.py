"""Exact medians, samples and ranks that avoid sorting an entire group in a single task.

Each operator first counts rows in coarse buckets, which Spark aggregates map-side, and then sorts
only the buckets, or the rows of the few relevant buckets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    median,
    percentile_approx,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from rackledger.operators.joins import join_summary
from rackledger.scratch import materialize

_SKETCH_ACCURACY = 10_000
_SAMPLE_BUCKET_BITS = 16


def with_group_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Add the ``row_count`` and exact ``median`` of each row's group. ``value_col`` must not contain nulls.

    Spark's ``median`` buffers a group's values in one task, so groups are counted first and it is only used for
    small ones. Null keys form their own groups. ``df`` is read several times.
    """
    group_sizes_df = df.groupBy(*keys).agg(count("*").alias("row_count"))
    large_keys_df = materialize(
        group_sizes_df.filter(col("row_count") > _SKETCH_ACCURACY)
    )
    group_window = Window.partitionBy(*keys)
    small_groups_df = join_summary(
        df, large_keys_df, keys, "left_anti", match_nulls=True
    ).withColumns(
        {
            "row_count": count("*").over(group_window),
            "median": median(value_col).over(group_window),
        }
    )
    if large_keys_df.isEmpty():
        return small_groups_df
    large_groups_df = join_summary(df, large_keys_df, keys, "inner", match_nulls=True)
    medians_df = materialize(
        _compute_medians_with_sketch(large_groups_df, keys, value_col)
    )
    return small_groups_df.unionByName(
        join_summary(large_groups_df, medians_df, keys, match_nulls=True)
    )


def stratified_sample(
    df: DataFrame, stratum_col: str, id_col: str, one_in_n: int, seed: int
) -> DataFrame:
    """Sample exactly ``1 / one_in_n`` of the rows in each stratum, rounded up.

    Adds ``stratum_rows`` and ``pick_no``. Selects the rows with the smallest hashes of the unique ``id_col``,
    so the sample depends on the seed but not on input order. ``df`` is read twice.
    """
    hashed_df = df.withColumn("_hash", xxhash64(lit(seed).cast("bigint"), id_col))
    bucketed_df = hashed_df.withColumn(
        "_bucket", shiftright("_hash", 64 - _SAMPLE_BUCKET_BITS)
    )
    stratum_window = Window.partitionBy(stratum_col)
    bucket_stats_df = bucketed_df.groupBy(stratum_col, "_bucket").count()
    bucket_stats_df = bucket_stats_df.select(
        stratum_col,
        "_bucket",
        F.sum("count").over(stratum_window).alias("stratum_rows"),
        (F.sum("count").over(stratum_window.orderBy("_bucket")) - col("count")).alias(
            "_before"
        ),
    )
    sample_size = expr(f"(stratum_rows + {one_in_n - 1}) DIV {one_in_n}")
    candidates_df = join_summary(
        bucketed_df,
        bucket_stats_df.filter(col("_before") < sample_size),
        [stratum_col, "_bucket"],
        "inner",
        match_nulls=True,
    )
    bucket_window = Window.partitionBy(stratum_col, "_bucket").orderBy("_hash", id_col)
    ranked_df = candidates_df.withColumn(
        "pick_no", col("_before") + F.row_number().over(bucket_window)
    )
    return ranked_df.filter(col("pick_no") <= sample_size).drop(
        "_hash", "_bucket", "_before"
    )


def rank_by_count(df: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add ``rank_col`` as 1 plus the number of rows with a greater ``count_col``. ``df`` is read twice.

    Only the distinct counts are sorted in a single task. Counts that sum to n have at most about
    sqrt(2n) distinct values.
    """
    tie_counts_df = df.groupBy(count_col).agg(count("*").alias("_ties"))
    preceding_count = F.sum("_ties").over(Window.orderBy(desc(count_col))) - col(
        "_ties"
    )
    return join_summary(
        df,
        tie_counts_df.select(count_col, (preceding_count + 1).alias(rank_col)),
        count_col,
    )


def _compute_medians_with_sketch(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Bound each median with a quantile sketch, using a margin above its error, and sort only the values in range."""
    margin = 4 / _SKETCH_ACCURACY
    bounds = percentile_approx(
        value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds_df = materialize(
        df.groupBy(*keys).agg(bounds[0].alias("_low"), bounds[1].alias("_high"))
    )
    clamped_value = greatest("_low", least(value_col, "_high")).alias("_value")
    counts_df = (
        join_summary(df, bounds_df, keys, match_nulls=True)
        .groupBy(*keys, "row_count", clamped_value)
        .count()
    )
    cumulative_df = counts_df.withColumn(
        "_up_to", F.sum("count").over(Window.partitionBy(*keys).orderBy("_value"))
    )
    middle_values_df = cumulative_df.filter(
        "2 * _up_to >= row_count AND 2 * (_up_to - count) <= row_count"
    )
    return middle_values_df.groupBy(*keys).agg(avg("_value").alias("median"))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per key, sorted by ``order_by``. Range partitioning spreads large groups over tasks."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    offset = F.sum("count").over(Window.partitionBy(*keys).orderBy("_range")) - col(
        "count"
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .count()
        .select(*partition_keys, offset.alias("_before"))
    )
    row_number = col("_before") + F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy(*order_by)
    )
    return (
        join_summary(partitioned_df, offsets_df, partition_keys, match_nulls=True)
        .withColumn(output_col, row_number)
        .drop("_range", "_before")
    )
