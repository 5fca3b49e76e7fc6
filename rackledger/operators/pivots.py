"""Pivot name-value rows into one column per name."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, struct

from rackledger.operators.columns import column


class PivotAttribute(NamedTuple):
    """Source of a pivoted column: the exact attribute ``name`` to match and the ``value`` column to read."""

    name: str
    value: str = "value"


def pivot_values(
    entities_df: DataFrame,
    values_df: DataFrame,
    attributes: Mapping[str, PivotAttribute],
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Pivot to one row per distinct row of ``entities_df``, with a column for each of the ``attributes``.

    ``values_df`` contains the columns of ``entities_df``, a ``name`` column and the value columns. For each entity and
    name, the last row by ``order_by`` is used even if its value is null, with ties broken by the greatest values.
    Missing attributes become typed nulls, and values without a matching entity are ignored. Key matching is
    null-safe.

    Pivot values are explicit, so no job runs to discover them, and other names are filtered out before the shuffle.
    """
    keys = entities_df.columns
    names = list(dict.fromkeys(attribute.name for attribute in attributes.values()))
    if not names:
        return entities_df.distinct()
    value_columns = list(
        dict.fromkeys(attribute.value for attribute in attributes.values())
    )
    entry = struct(
        struct(*order_by, lit(0)).alias("order"),
        struct(*map(column, value_columns)).alias("values"),
    )
    # Pivot on the name's index because attribute names may differ only by case, while column names cannot.
    name_index = array_position(lit(names), col("name")).alias("_number")
    entries_df = values_df.filter(col("name").isin(names)).select(
        *map(column, keys), name_index, entry.alias("_entry")
    )
    # Add a placeholder entry for each entity to avoid a join after the aggregation.
    placeholder = struct(lit(None), lit(None)).cast(
        entries_df.schema.toNullable()["_entry"].dataType
    )
    combined_df = entries_df.union(
        entities_df.select(*map(column, keys), lit(0), placeholder)
    )
    pivoted_df = (
        combined_df.groupBy(*map(column, keys))
        .pivot("_number", list(range(len(names) + 1)))
        .agg(F.max("_entry"))
    )
    output_columns = (
        col(str(names.index(attribute.name) + 1))["values"][attribute.value].alias(
            alias
        )
        for alias, attribute in attributes.items()
    )
    return pivoted_df.filter(col("0").isNotNull()).select(
        *map(column, keys), *output_columns
    )
