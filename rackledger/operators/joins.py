"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) broadcasts small inputs and otherwise splits skewed partitions, but it only
splits when both sides come directly from a shuffle, and never splits the right side of a left join.
These joins therefore use null-safe equality, which forces a separate shuffle even for a side that was just
aggregated by the same key, and salt the right side when it has many rows per key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from rackledger.operators.columns import column, project_columns, rename_columns
from rackledger.operators.rows import (
    count_occurrences,
    split_into_batches,
    repeat_rows,
    expand_batches,
)
from rackledger.scratch import materialize, materialize_all, materialize_with

MAX_UNSALTED_FANOUT = 16
ROWS_PER_SALT = 1000
TASKS_PER_CORE = 4
PREFILTER_SLOTS = 2**21


def join_summary(
    rows: DataFrame,
    summary_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, which may have skewed keys, to a ``summary_df`` with few rows per key.

    The result has the columns of ``rows`` followed by the summary's non-key columns. Null keys match only
    if ``match_nulls`` is set.
    """
    keys = [on] if isinstance(on, str) else list(on)
    aliases = {key: f"_key{position}" for position, key in enumerate(keys)}
    summary_df = rename_columns(summary_df, aliases)
    if not match_nulls:
        summary_df = summary_df.filter(
            " AND ".join(f"{alias} IS NOT NULL" for alias in aliases.values())
        )
    join_condition = [
        column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(summary_df, join_condition, how).drop(*aliases.values())


def find_missing_keys(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``expected_df`` whose key is not in ``actual_df``, using a null-safe anti join."""
    return join_summary(
        expected_df,
        project_columns(actual_df, keys).distinct(),
        keys,
        "left_anti",
        match_nulls=True,
    )


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep all rows whose key may be in ``keys_df``. An exact join must follow to remove false positives."""
    return split_by_bloom_filter(rows, keys_df, key)[0]


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches against ``keys_df``.

    Each output scans ``rows`` without shuffling it. The broadcast Bloom filter sets three bits of one long per key
    and is capped at :data:`PREFILTER_SLOTS` longs regardless of key count. The false positive rate is about 1% at
    10 million keys and 50% at 70 million.
    """
    key_hash = xxhash64(key)
    slot = pmod(key_hash, lit(PREFILTER_SLOTS))
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter_df = keys_df.groupBy(slot.alias("_slot")).agg(
        bit_or(bitmask).alias("_bits")
    )
    might_contain = [slot == col("_slot"), bitmask.bitwiseAND(col("_bits")) == bitmask]
    return tuple(
        rows.join(broadcast(bloom_filter_df), might_contain, how)
        for how in ("left_semi", "left_anti")
    )


def lookup_join(df: DataFrame, master: DataFrame, *keys: str) -> DataFrame:
    """Left join each record to all matching ``master`` rows. Unmatched records appear once, padded with nulls.

    The join is null-safe. Overlapping non-key columns get the suffixes ``_x`` and ``_y``.
    """
    return many_to_many_join(
        *_suffix_overlapping_columns(df, master, keys), keys, "left"
    )


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join where a key may have many rows on both sides.

    AQE sizes tasks by their input and cannot predict join fan-out, so both sides are counted for keys that occur
    more than :data:`MAX_UNSALTED_FANOUT` times in ``right``. Keys with high fan-out are joined separately by
    :func:`salted_pairs`. ``right`` is read several times.
    """
    frequent_keys_df = count_occurrences(project_columns(right, keys), "_right").filter(
        col("_right") > MAX_UNSALTED_FANOUT
    )
    if frequent_keys_df.isEmpty():
        return join_summary(left, right, keys, how, match_nulls=True)

    left = materialize(left)
    key_counts_df = join_summary(
        count_occurrences(project_columns(left, keys), "_left"),
        frequent_keys_df,
        keys,
        "inner",
        match_nulls=True,
    )
    is_skewed = (
        f"_right > {ROWS_PER_SALT} OR double(_left) * _right > {ROWS_PER_SALT**2 // 10}"
    )
    skewed_keys_df, skewed_key_count = materialize_with(
        project_columns(key_counts_df.filter(is_skewed), keys), count("*")
    )
    if not skewed_key_count:
        return join_summary(left, right, keys, how, match_nulls=True)

    unskewed_dfs = [
        join_summary(df, skewed_keys_df, keys, "left_anti", match_nulls=True)
        for df in (left, right)
    ]
    skewed_dfs = [
        join_summary(df, skewed_keys_df, keys, "left_semi", match_nulls=True)
        for df in (left, right)
    ]
    return join_summary(*unskewed_dfs, keys, how, match_nulls=True).unionByName(
        salted_pairs(*skewed_dfs, keys)
    )


def salted_pairs(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Perform a salted, null-safe inner join for keys that may be heavily skewed on both sides.

    Each side's rows for a key are salted into buckets of about :data:`ROWS_PER_SALT`, and each pair of left and
    right buckets is joined in its own grid cell. Duplicate rows are salted per batch.
    """
    batch_size = max(ROWS_PER_SALT // 10, 1)
    left, right = materialize_all(
        *(
            split_into_batches(count_occurrences(df, "_n"), "_n", batch_size)
            for df in (left, right)
        )
    )
    num_salts = ceil(F.sum("_n") / ROWS_PER_SALT)
    left_salts_df = left.groupBy(*map(column, keys)).agg(num_salts.alias("_left_salts"))
    right_salts_df = right.groupBy(*map(column, keys)).agg(
        num_salts.alias("_right_salts")
    )
    grid_df = materialize(
        join_summary(left_salts_df, right_salts_df, keys, "inner", match_nulls=True)
    )
    num_partitions = TASKS_PER_CORE * left.sparkSession.sparkContext.defaultParallelism
    salted_key = struct(
        *map(column, keys), expr("_left_salt * _right_salts + _right_salt AS _number")
    ).alias("_cell")

    def salt_and_replicate(
        batches_df: DataFrame, side: str, other_side: str
    ) -> DataFrame:
        salted_df = (
            join_summary(batches_df, grid_df, keys, "inner", match_nulls=True)
            .withColumn(
                f"_{side}_salt",
                pmod(xxhash64(*map(column, batches_df.columns)), f"_{side}_salts"),
            )
            .withColumn(
                f"_{other_side}_salt",
                expr(f"explode(sequence(0, _{other_side}_salts - 1))"),
            )
        )
        return expand_batches(
            salted_df.select(*map(column, batches_df.columns), salted_key).repartition(
                num_partitions, "_cell"
            ),
            "_n",
        )

    return (
        salt_and_replicate(left, "left", "right")
        .join(salt_and_replicate(right, "right", "left").drop(*keys), "_cell")
        .drop("_cell")
    )


def outer_reconcile(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a null-safe full outer join that returns each key column once.

    A key with m rows on one side and n on the other produces m * n rows, or m + n if either is 0.
    If the inputs contain only key columns, only these counts are shuffled.
    """
    if set(left.columns) == set(right.columns) == set(keys):
        return repeat_rows(
            count_reconciled_rows(project_columns(left, keys), right, "_copies"),
            "_copies",
        )
    left, right = _suffix_overlapping_columns(left, right, keys)
    return lookup_join(left, right, *keys).unionByName(
        find_missing_keys(right, left, keys), allowMissingColumns=True
    )


def count_reconciled_rows(left: DataFrame, right: DataFrame, copies: str) -> DataFrame:
    """Return the distinct rows of :func:`outer_reconcile` on all columns, with their counts in column ``copies``."""
    tagged_df = left.withColumn("_left", lit(True)).unionByName(
        right.withColumn("_left", lit(False))
    )
    output_count = expr(
        "greatest(count_if(_left), 1) * greatest(count_if(NOT _left), 1)"
    )
    return tagged_df.groupBy(*map(column, left.columns)).agg(output_count.alias(copies))


def _suffix_overlapping_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    overlapping_columns = (set(left.columns) & set(right.columns)) - set(keys)
    return (
        rename_columns(left, {name: f"{name}_x" for name in overlapping_columns}),
        rename_columns(right, {name: f"{name}_y" for name in overlapping_columns}),
    )
