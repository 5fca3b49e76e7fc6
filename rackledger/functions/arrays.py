"""Helpers for array column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    array_size,
    concat,
    expr,
    reverse,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def deduplicate_by_name(entries: Column) -> Column:
    """Deduplicate an array of structs by ``name``, keeping the last occurrence and dropping null names."""

    def deduplicate(items: Column) -> Column:
        names, count = items["name"], array_size(items)
        # Append a null so that a null name counts as a duplicate.
        all_distinct = (
            array_size(array_distinct(concat(names, expr("array(NULL)")))) > count
        )
        deduplicated = F.filter(
            items,
            lambda entry, i: array_position(reverse(names), entry["name"]) == count - i,
        )
        return when(all_distinct, items).otherwise(deduplicated)

    return let(entries, deduplicate)
