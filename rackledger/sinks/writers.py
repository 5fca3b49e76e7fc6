"""Write strategies for overwriting report tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    expr,
    greatest,
    length,
    lit,
    rtrim,
    struct,
    zip_with,
)
from pyspark.sql.types import StringType

from rackledger.operators.columns import (
    column,
    project_columns,
    quoted,
    normalize_for_storage,
)
from rackledger.operators.rows import cluster_by
from rackledger.sinks.warehouse import Table, Warehouse

# Minimum declared width of a string column.
DEFAULT_WIDTH = 255


def write_inferred(table: Table, df: DataFrame) -> DataFrame:
    """Overwrite a table with a DataFrame of any schema and return the written data.

    Column names are deduplicated case-insensitively, keeping the first. Nested values become JSON and NaN becomes null.
    """
    return table.replace(normalize_for_storage(df))


def write_keyed(
    table: Table, df: DataFrame, key: str, copies: str | None = None
) -> DataFrame:
    """Write like :func:`write_inferred`, but optimize the file layout for point lookups on ``key``.

    Sorting lets Parquet min/max statistics prune almost every row group, and a Bloom filter prunes the
    last one if the key is absent. For pre-aggregated input, ``copies`` names the row count column.
    """
    options = {
        f"parquet.bloom.filter.enabled#{key}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }
    return table.replace(
        cluster_by(normalize_for_storage(df), key, copies), options=options
    )


def write_declared(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    types: Mapping[str, str],
    key: str | None = None,
) -> DataFrame:
    """Overwrite a table with the rows whose ``rejects`` array is empty, cast to the declared ``types``.

    Rejected rows are quarantined with all their columns. The target table is written last.
    """
    warehouse.quarantine(name).replace(df.filter("size(rejects) > 0"))
    valid_df = project_columns(df.filter("size(rejects) = 0"), list(types))
    typed_df = valid_df.selectExpr(
        *(f"CAST({quoted(field)} AS {data_type})" for field, data_type in types.items())
    )
    table = warehouse.table(name)
    return write_keyed(table, typed_df, key) if key else write_inferred(table, typed_df)


def rejects(bad_values: Mapping[str, Column], reason: str) -> Column:
    """Build an array with a ``(column_name, reason, bad_value)`` struct for each non-null value in ``bad_values``."""
    entries = zip_with(
        lit(list(bad_values)),
        array(*bad_values.values()),
        lambda name, value: struct(
            name.alias("column_name"),
            lit(reason).alias("reason"),
            value.alias("bad_value"),
        ),
    )
    return F.filter(entries, lambda entry: entry["bad_value"].isNotNull())


def too_long(widths: Mapping[str, int]) -> Column:
    """Build the :func:`rejects` array for strings that exceed their column's declared width in code points."""
    bad_values = {
        name: expr(f"if(length({quoted(name)}) > {width}, {quoted(name)}, NULL)")
        for name, width in widths.items()
    }
    return rejects(bad_values, "too_long")


def compute_column_widths(df: DataFrame) -> DataFrame:
    """Compute each string column's ``max_length``, ignoring trailing spaces, and the ``width`` to declare for it."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    max_lengths = df.agg(
        *(F.max(length(rtrim(column(name)))).alias(name) for name in string_cols)
    )
    unpivoted_df = max_lengths.unpivot([], None, "column_name", "max_length")
    return unpivoted_df.withColumn("width", greatest("max_length", lit(DEFAULT_WIDTH)))
