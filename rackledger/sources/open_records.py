"""Schema inference for records represented as arrays of cells, each with a ``column_name``, ``kind`` and ``text``.

Spark's built-in inference sorts fields by name and fails on names that differ only by case, so the schema is inferred
from the cells. Every name gets a typed column, with no limit on their number. Objects with dynamic keys, such as labels
by id, would grow the schema without bound, so callers list them to keep each as a single column.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import chain, count

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    from_json,
    lit,
    lower,
    map_entries,
    map_filter,
    map_from_arrays,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    row_number,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from rackledger.functions.arrays import deduplicate_by_name, let
from rackledger.functions.payloads import compact_json
from rackledger.operators.columns import quoted
from rackledger.operators.profiles import column_values
from rackledger.operators.rows import with_expensive_column

# Fallback column for cells that can't get their own, such as those whose name differs from another only by case.
OTHER_FIELDS = "other_fields"

_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'


def flatten_json_record(
    record: Column | str, preserved_objects: Collection[str] = ()
) -> Column:
    """Flatten a JSON object of any depth into one cell per leaf field, in document order.

    ``nested`` fields get dot-separated names. Arrays and the objects named in ``preserved_objects`` are not flattened.
    Any input other than a well-formed object yields an empty array.
    """
    # "1" and 1 are indistinguishable once parsed as text, so prefix every string with a quote marker before parsing.
    marked_json = regexp_replace(record, f'"{_STRING_TAIL_PATTERN}', r'"\\"$1')

    def should_expand(field: Column) -> Column:
        return field["value"].startswith("{") & ~field["name"].isin(*preserved_objects)

    def parse_children(field: Column) -> Column:
        return when(
            should_expand(field),
            _parse_fields(field["value"], concat(field["name"], lit("."))),
        )

    def build_state(fields: Column) -> Column:
        return struct(
            fields.alias("fields"),
            (~exists(fields, should_expand).eqNullSafe(True)).alias("is_flat"),
        )

    def flatten_level(state: Column, _: Column) -> Column:
        expanded = transform(
            state["fields"], lambda field: coalesce(parse_children(field), array(field))
        )
        return when(state["is_flat"], state).otherwise(
            let(flatten(expanded), build_state)
        )

    # The number of opening braces bounds the nesting depth. Once the record is flat, remaining steps are no-ops.
    steps = regexp_extract_all(record, lit(r"\{"), 0)
    leaf_fields = aggregate(
        steps, let(_parse_fields(marked_json, lit("")), build_state), flatten_level
    )["fields"]
    return transform(coalesce(leaf_fields, array()), _cell)


def infer_columns(
    records: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Infer each group's columns from the ``cells`` of its records, ordered by ``order_by``.

    Each row has a column's ``stored_type``, non-null count (``filled_values``) and first occurrence (``first_met``).
    ``kept`` flags the first of any case-insensitive duplicates, and ``overflows`` flags an integer overflowing bigint.
    """
    cells = records.select(
        *group_by, *order_by, posexplode_outer("cells").alias("place", "cell")
    )
    column_stats = (
        cells.filter("place IS NOT NULL")
        .groupBy(*group_by, "cell.column_name")
        .agg(
            F.expr(
                "collect_set(cell.kind) FILTER (WHERE cell.kind != 'null') AS kinds"
            ),
            F.expr("count_if(cell.kind != 'null') AS filled_values"),
            F.expr(
                "any(cell.kind = 'integer' AND try_cast(cell.text AS bigint) IS NULL) AS overflows"
            ),
            F.min(struct(*order_by, "place", "cell.nested")).alias("first_met"),
        )
    )
    stored_type_sql = """
        CASE WHEN kinds = array('integer') THEN 'bigint'
             WHEN array_remove(kinds, 'integer') = array('decimal') THEN 'double'
             WHEN kinds = array('boolean') THEN 'boolean'
             WHEN kinds = array('time') THEN 'timestamp_ntz'
             ELSE 'string' END"""
    name_window = Window.partitionBy(*group_by, lower("column_name")).orderBy(
        "first_met", "column_name"
    )
    derived_columns = {
        "stored_type": F.expr(stored_type_sql),
        "kept": row_number().over(name_window) == 1,
    }
    return column_stats.withColumns(derived_columns).drop("kinds")


@dataclass(frozen=True)
class OpenSchema:
    """The ``kept`` rows of :func:`infer_columns`, ordered by first record, then top-level before nested fields."""

    columns: list[Row]

    @classmethod
    def of(cls, records: DataFrame, order_by: Sequence[str] = ()) -> "OpenSchema":
        """Infer the schema from the ``cells`` of all records, ordered by ``order_by``."""
        sort_key = struct(
            *(f"first_met.{name}" for name in (*order_by, "nested", "place"))
        )
        columns_df = (
            infer_columns(records, [], order_by)
            .filter("kept")
            .withColumn("appearance", sort_key)
        )
        return cls(
            sorted(
                columns_df.collect(),
                key=lambda column: (column.appearance, column.column_name),
            )
        )

    def overflowing(self) -> list[str]:
        """Return the integer columns that are stored as strings because a value exceeds 64 bits."""
        return [
            column.column_name
            for column in self.columns
            if column.overflows and column.stored_type == "bigint"
        ]

    def spread(self, records: DataFrame, replaced: Collection[str] = ()) -> DataFrame:
        """Expand ``cells`` into typed columns, plus an :data:`OTHER_FIELDS` map of any remaining cells.

        Other input columns are preserved. Those listed in ``replaced`` override the field with exactly the same name.
        Any other field with a conflicting or empty name gets a numeric suffix.
        """
        names = [column.column_name for column in self.columns]
        overflow_names = set(self.overflowing())
        reserved = {
            name.lower()
            for name in (*records.columns, OTHER_FIELDS, "")
            if name != "cells"
        }
        used_names = reserved | {name.lower() for name in names}

        def build_select_expr(column: Row) -> str:
            name = column.column_name
            if name in replaced:
                return quoted(name)
            candidates = (f"{name}_{suffix}" for suffix in count(2))
            alias = (
                next(c for c in candidates if c.lower() not in used_names)
                if name.lower() in reserved
                else name
            )
            stored_type = "string" if name in overflow_names else column.stored_type
            return f"CAST(cells.own.{quoted(name)} AS {stored_type}) AS {quoted(alias)}"

        def split_fields(field_map: Column) -> Column:
            # Parse once to extract all columns. A map lookup per column would rescan the cells each time.
            schema = StructType(
                [StructField(name, StringType()) for name in names or [""]]
            )
            known_fields = from_json(
                to_json(field_map),
                schema,
                {"columnNameOfCorruptRecord": uuid.uuid4().hex},
            )
            other_fields = map_filter(
                field_map, lambda name, text: text.isNotNull() & ~name.isin(names)
            )
            return struct(known_fields.alias("own"), other_fields.alias("other"))

        entries = col("cells").cast(
            "array<struct<name string, kind string, text string, nested boolean>>"
        )
        cell_map = let(
            deduplicate_by_name(entries),
            lambda cells: map_from_arrays(cells["name"], cells["text"]),
        )
        field_exprs = [
            *map(build_select_expr, self.columns),
            f"if(size(cells.other) > 0, cells.other, NULL) AS {OTHER_FIELDS}",
        ]
        input_columns = [
            name
            for name in records.columns
            if name not in replaced or name not in names
        ]
        select_exprs = chain.from_iterable(
            field_exprs if name == "cells" else [quoted(name)] for name in input_columns
        )
        return with_expensive_column(
            records, "cells", let(cell_map, split_fields)
        ).selectExpr(*select_exprs)

    def stored_values(
        self, stored_df: DataFrame, added: Collection[str] = ()
    ) -> DataFrame:
        """Return :func:`column_values` for the inferred and ``added`` columns of a stored :meth:`spread` result.

        Column order and types follow the stored table. Fields with a numeric suffix use their original names.
        """
        end = stored_df.columns.index(OTHER_FIELDS)
        inferred_columns = stored_df.columns[end - len(self.columns) : end]
        added_columns = [name for name in stored_df.columns[end:] if name in added]
        names = [*(column.column_name for column in self.columns), *added_columns]
        return column_values(
            stored_df.select(*map(quoted, [*inferred_columns, *added_columns])), names
        )


def _parse_fields(marked_json: Column, prefix: Column) -> Column:
    def to_field(entry: Column) -> Column:
        name = concat(prefix, _strip_marker(entry["key"]))
        return struct(
            name.alias("name"),
            entry["value"].alias("value"),
            (prefix != "").alias("nested"),
        )

    return deduplicate_by_name(
        transform(map_entries(from_json(marked_json, "map<string, string>")), to_field)
    )


def _cell(field: Column) -> Column:
    value = field["value"]
    kind = (
        when(value.isNull(), "null")
        .when(value.startswith('"'), "text")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .when(value.isin("true", "false"), "boolean")
        .when(value.rlike("[.eE]"), "decimal")
        .otherwise("integer")
    )
    json_text = let(
        regexp_replace(value, rf'"\\"{_STRING_TAIL_PATTERN}', '"$1'), compact_json
    )
    text = (
        when(value.startswith('"'), _strip_marker(value))
        .when(value.rlike(r"\A[\[{]"), json_text)
        .otherwise(value)
    )
    cell = {
        "column_name": field["name"],
        "kind": kind,
        "text": text,
        "nested": field["nested"],
    }
    return struct(*(expr.alias(name) for name, expr in cell.items()))


def _strip_marker(marked_text: Column) -> Column:
    return substr(marked_text, lit(2))
