"""Extract typed values from records stored as variants, without requiring a schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    lit,
    map_from_arrays,
    map_keys,
    posexplode,
    schema_of_variant,
    try_variant_get,
    variant_get,
    when,
)

# Maps Spark type names to value kinds. Any other scalar is a number with a fraction, an exponent or over 64 bits.
_SCALAR_KINDS = {
    "VOID": "null",
    "STRING": "text",
    "BIGINT": "integer",
    "BOOLEAN": "boolean",
}
_VALUE_TYPES = {
    "text": "string",
    "integer": "bigint",
    "decimal": "double",
    "boolean": "boolean",
}


def extract_path_values(
    df: DataFrame, variant_col: str, paths: Sequence[str]
) -> DataFrame:
    """Explode ``variant_col`` into one row per ``path`` that resolves to a value, including JSON null.

    Paths use dots for object fields and ``[n]`` for zero-based array indexes. Write a field name containing a dot as
    ``['a.b']``. Names are case-sensitive. ``value_kind`` indicates which of ``value_text``, ``value_integer``,
    ``value_decimal`` and ``value_boolean`` is populated, or is ``null``, ``array`` or ``object``. For arrays and
    objects, ``members`` holds the number of elements or fields.

    This is a projection, so it does not shuffle data or collect field names.
    """
    paths, other_columns = list(dict.fromkeys(paths)), df.drop(variant_col).columns
    path_values = [
        variant_get(
            variant_col, f"${path}" if path.startswith("[") else f"$.{path}", "variant"
        )
        for path in paths
    ]
    exploded_df = df.select(
        *other_columns,
        posexplode(array(*path_values).cast("array<variant>")).alias(
            "_place", "_value"
        ),
    )
    value = col("_value")
    element_count = array_size(try_variant_get(value, "$", "array<variant>"))
    field_count = array_size(
        map_keys(try_variant_get(value, "$", "map<string, variant>"))
    )
    kind = (
        when(element_count.isNotNull(), "array")
        .when(field_count.isNotNull(), "object")
        .otherwise(_scalar_kind(value))
    )
    typed_columns = (
        when(col("value_kind") == name, variant_get(value, "$", data_type)).alias(
            f"value_{name}"
        )
        for name, data_type in _VALUE_TYPES.items()
    )
    path = get(lit(paths).cast("array<string>"), "_place").alias("path")
    classified_df = exploded_df.filter(value.isNotNull()).withColumn("value_kind", kind)
    return classified_df.select(
        *other_columns,
        path,
        "value_kind",
        *typed_columns,
        coalesce(element_count, field_count).alias("members"),
    )


def _scalar_kind(value: Column) -> Column:
    kind_by_type = map_from_arrays(
        lit(list(_SCALAR_KINDS)), lit(list(_SCALAR_KINDS.values()))
    )
    return coalesce(kind_by_type[schema_of_variant(value)], lit("decimal"))
