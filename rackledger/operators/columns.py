"""Column-level DataFrame operators. All are projections and never trigger a shuffle."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    StringType,
    StructType,
)

from rackledger.errors import SchemaError
from rackledger.functions.numbers import nan_to_null

_NESTED_TYPES = (ArrayType, MapType, StructType)


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return col(quoted(name))


def require_columns(df: DataFrame, column_names: Iterable[str]) -> None:
    """Raise a :class:`SchemaError` listing any ``column_names`` missing from the DataFrame."""
    missing_columns = sorted(set(column_names) - set(df.columns))
    if missing_columns:
        raise SchemaError(f"required columns are absent: {', '.join(missing_columns)}")


def rename_columns(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact name, ignoring names that are not in the DataFrame."""
    new_names = [column_mapping.get(name, name) for name in df.columns]
    return df if new_names == df.columns else df.toDF(*new_names)


def project_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select the given columns in order, raising an error if any are missing."""
    require_columns(df, column_names)
    return df.select(*map(column, column_names))


def drop_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Drop the given columns. Unlike ``DataFrame.drop``, raise an error if any are missing."""
    require_columns(df, column_names)
    return df.drop(*column_names)


def dedupe_columns(df: DataFrame) -> DataFrame:
    """Deduplicate columns by case-insensitive name, keeping the first. Values are not merged."""
    first_occurrences = {}
    for position, name in enumerate(df.columns):
        first_occurrences.setdefault(name.lower(), (position, name))
    if len(first_occurrences) == len(df.columns):
        return df
    positions, names = zip(*first_occurrences.values())
    indexed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return indexed_df.select(*(f"c{position}" for position in positions)).toDF(*names)


def flatten_records(df: DataFrame, separator: str = ".") -> DataFrame:
    """Recursively flatten structs into ``parent.child`` columns, placed last. Arrays are not exploded."""

    def flatten_field(
        name: str, value: Column, data_type: DataType
    ) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for child in data_type:
                yield from flatten_field(
                    f"{name}{separator}{child.name}", value[child.name], child.dataType
                )
        else:
            yield value.alias(name)

    fields = sorted(df.schema, key=lambda field: isinstance(field.dataType, StructType))
    return df.select(
        *(
            leaf
            for field in fields
            for leaf in flatten_field(field.name, column(field.name), field.dataType)
        )
    )


def stringify_nested(df: DataFrame) -> DataFrame:
    """Serialize all array, map and struct columns to JSON strings, preserving nulls."""
    return _convert_columns_by_type(
        df, _NESTED_TYPES, lambda value: to_json(value, {"ignoreNullFields": "false"})
    )


def normalize_for_storage(df: DataFrame) -> DataFrame:
    """Normalize a DataFrame for file and database sinks: unique column names, scalar values and no NaN."""
    serialized_df = stringify_nested(dedupe_columns(df))
    typed_df = _convert_columns_by_type(
        serialized_df, (NullType,), lambda value: value.cast("string")
    )
    return _convert_columns_by_type(typed_df, (FloatType, DoubleType), nan_to_null)


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A column that is a string in any input is cast to string in all. Spark would otherwise cast the strings and fail.
    """
    tables = list(tables)
    types_by_column = defaultdict(set)
    for field in (field for df in tables for field in df.schema):
        types_by_column[field.name].add(field.dataType)
    mixed_type_columns = {
        name
        for name, types in types_by_column.items()
        if len(types) > 1 and StringType() in types
    }
    if mixed_type_columns:
        tables = [
            df.withColumns(
                {
                    name: column(name).cast("string")
                    for name in mixed_type_columns & set(df.columns)
                }
            )
            for df in tables
        ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def _convert_columns_by_type(
    df: DataFrame, types: tuple[type, ...], convert: Callable[[Column], Column]
) -> DataFrame:
    column_names = [
        field.name for field in df.schema if isinstance(field.dataType, types)
    ]
    return (
        df.withColumns({name: convert(column(name)) for name in column_names})
        if column_names
        else df
    )
