"""Operators that select, explode or replicate rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    explode_outer,
    least,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from rackledger.functions.text import tokens
from rackledger.operators.columns import column

# Maximum number of copies that a single input row expands to within a task.
COPIES_PER_BATCH = 10_000


def with_expensive_column(
    df: DataFrame, output_col: str, expression: Column
) -> DataFrame:
    """Add an expensive column in a way that prevents downstream filters from recomputing it.

    The optimizer inlines a projected expression into every predicate it pushes down, but it cannot push
    a predicate through the generator that produces the column.
    """
    return df.withColumn(output_col, explode(array(expression)))


def with_optimizer_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, so a plan that reads them repeatedly computes them once.

    Spark reuses a shuffle only between identical plans. Predicate pushdown and column pruning would make
    each consumer's plan differ, but neither can pass through a generator.
    """
    return df.selectExpr("inline(array(struct(*)))")


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each key.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_columns), order_by).alias("latest")
    )
    return latest_df.select(
        *(name if name in keys else f"latest.{name}" for name in df.columns)
    )


def explode_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Explode a column into one row per whitespace-separated token. Rows without tokens are kept with a null."""
    return df.withColumn(text_col, explode_outer(tokens(column(text_col))))


def count_occurrences(df: DataFrame, count_col: str) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``count_col``."""
    return df.groupBy(*map(column, df.columns)).agg(count("*").alias(count_col))


def split_into_batches(
    df: DataFrame, count_col: str, batch_size: int = COPIES_PER_BATCH
) -> DataFrame:
    """Split each counted row into rows with a count of at most ``batch_size``, identified by a ``_batch`` column."""
    batches_df = df.withColumn(
        "_batch", explode(sequence(lit(0), col(count_col) - 1, lit(batch_size)))
    )
    return batches_df.withColumn(
        count_col, least(lit(batch_size), col(count_col) - col("_batch"))
    )


def expand_batches(batches_df: DataFrame, count_col: str) -> DataFrame:
    """Expand the output of :func:`split_into_batches` into individual rows."""
    return batches_df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col, "_batch"
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, which must be at least 1.

    Rows with very large counts are split into batches and distributed across executors. Other rows are not shuffled.
    """
    exceeds_batch_size = col(count_col) > COPIES_PER_BATCH
    batches_df = split_into_batches(df.filter(exceeds_batch_size), count_col)
    partitioned_df = batches_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism,
        *map(column, batches_df.columns),
    )
    return expand_batches(
        df.filter(~exceeds_batch_size).unionByName(
            partitioned_df, allowMissingColumns=True
        ),
        count_col,
    )


def cluster_by(df: DataFrame, key: str, count_col: str | None = None) -> DataFrame:
    """Range-partition and sort by ``key`` so that each output file covers a narrow key range.

    A hot key spans several partitions, even if all its rows are duplicates. For input that is already counted,
    pass ``count_col`` to repeat each row that many times.
    """
    batches_df = split_into_batches(
        (
            df.withColumnRenamed(count_col, "_copies")
            if count_col
            else count_occurrences(df, "_copies")
        ),
        "_copies",
    )
    partitioned_df = batches_df.repartitionByRange(
        column(key), xxhash64(*map(column, batches_df.columns))
    )
    return expand_batches(partitioned_df, "_copies").sortWithinPartitions(column(key))
