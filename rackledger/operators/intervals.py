"""Operators on half-open intervals per key, stored as ``start`` and ``end`` columns of any orderable type."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, least

from rackledger.operators.joins import join_summary


def merge_intervals(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping and adjacent intervals for each key."""
    with_max_end_df = _with_previous_max_end(intervals_df, keys)
    island_id = count_if(col("start") > col("reach")).over(
        Window.partitionBy(*keys).orderBy("start", "end")
    )
    islands = with_max_end_df.withColumn("stretch", island_id).groupBy(*keys, "stretch")
    return islands.agg(F.min("start").alias("start"), F.max("end").alias("end")).drop(
        "stretch"
    )


def find_gaps(
    keys_df: DataFrame, coverage_df: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the gaps in ``coverage_df`` between ``start`` and ``end`` for each distinct row of ``keys_df``."""
    keys = keys_df.columns
    keys_df = keys_df.distinct()
    matched_df = join_summary(
        coverage_df, keys_df, keys, "left_semi", match_nulls=True
    ).select(*keys, "start", "end")
    with_sentinel_df = matched_df.union(keys_df.select(*keys, end, end))
    gaps_df = _with_previous_max_end(with_sentinel_df, keys).select(
        *keys, greatest("reach", start), least("start", end)
    )
    return gaps_df.toDF(*keys, "start", "end").filter(col("start") < col("end"))


def _with_previous_max_end(intervals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``reach``, the maximum ``end`` of all preceding intervals with the same key."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("start", "end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return intervals_df.withColumn("reach", F.max("end").over(preceding_window))
