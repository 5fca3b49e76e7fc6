"""Text column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    transform,
    xxhash64,
)

from rackledger.functions.arrays import let

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"


def null_to_empty(text: Column | str) -> Column:
    """Cast to string, replacing null with an empty string."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("string"), lit("")
    )


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null returns an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(f"{NON_SPACE}+"), 0)


def document_key() -> Column:
    """Build a non-null join key that distinguishes documents even if their ``doc_id`` is null or duplicated.

    The key is a string because Spark casts struct join keys, which reshuffles data that is already partitioned correctly.
    """
    return concat_ws(
        ":", xxhash64("text").cast("string"), col("doc_id").cast("string")
    ).alias("document")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, returning 0 if both are 0."""
    return numerator / greatest(denominator, lit(1))


def count_matched_chars(text: Column, pattern: str) -> Column:
    """Count the characters in ``text`` covered by matches of ``pattern``."""
    return length(text) - length(regexp_replace(text, pattern, ""))


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an array.

    Uses a prefix scan that doubles the offset on each pass, since appending in a fold would copy the array at every step.
    """

    def scan_step(sums: Column, exponent: Column) -> Column:
        offset = call_function("shiftleft", lit(1), exponent)
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - offset), lit(0)),
        )

    return let(
        numbers,
        lambda values: aggregate(
            sequence(lit(0), length(F.bin(size(values)))), values, scan_step
        ),
    )
