"""Numeric parsing, unit conversion and rounding.

The reports use two rounding methods. Spark's ``round`` and ``bround`` match neither, because both operate on a
double's shortest decimal representation. The difference matters: block storage rows are matched on rounded sizes.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnan,
    lit,
    map_from_arrays,
    rint,
    signum,
    try_element_at,
    when,
    zeroifnull,
)

GB_PER_TB = 1024
KB_PER_GB = 1024**2
BYTES_PER_TB = 1024**4

# Case-sensitive size units used in the file share exports, from 1024^0 to 1024^5 bytes.
SIZE_UNITS = ("b", "k", "M", "G", "T", "P")

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
_INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"


def is_number(text: Column) -> Column:
    """Check for a decimal with optional sign, exponent and surrounding spaces. Rejects "NaN" and "1,024"."""
    return text.rlike(_DECIMAL_PATTERN)


def to_double(text: Column) -> Column:
    """Parse a string as a double. Return null if it is not numeric."""
    return when(is_number(text), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse a string as a 64-bit integer. Return null if it is invalid."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, preserving the data type."""
    return when(~isnan(number), number)


def round_scaled(number: Column, places: int = 2) -> Column:
    """Scale by a power of ten in double precision, round half to even and scale back: 2.675 becomes 2.68."""
    scale = 10.0**places
    # Adding zero normalizes -0.0 to 0.0.
    return rint(number * scale) / scale + 0.0


def round_exact(number: Column, places: int = 2) -> Column:
    """Round the exact value of a double, ties to even: 2.675 is stored slightly lower and becomes 2.67.

    Scaling can introduce false ties. Dekker's product recovers the rounding error of the multiplication,
    and the sign of that error breaks such ties. The result is exact for up to 11 decimal places.
    """
    scale = 10.0**places
    scaled = number * scale
    split_product = number * (2.0**27 + 1)
    high_bits = split_product - (split_product - number)
    rounding_error = (high_bits * scale - scaled) + (number - high_bits) * scale
    nearest = rint(scaled)
    return (
        when(F.abs(scaled) >= 2.0**53, number)
        .when(
            F.abs(scaled - nearest) == 0.5,
            rint(scaled + signum(rounding_error) * 0.5) / scale,
        )
        .otherwise(nearest / scale)
    ) + 0.0


def scale_units(number: Column, divisor: int, places: int = 2) -> Column:
    """Convert to a unit that is ``divisor`` times as large, and round with :func:`round_scaled`."""
    return round_scaled(number / float(divisor), places)


def unit_in_tb(unit: Column) -> Column:
    """Return the factor that converts ``unit`` to terabytes, or null if it is not in :data:`SIZE_UNITS`."""
    factors = [1024.0**power / BYTES_PER_TB for power in range(len(SIZE_UNITS))]
    return try_element_at(map_from_arrays(lit(list(SIZE_UNITS)), lit(factors)), unit)


def size_to_tb(size: Column, unit: Column) -> Column:
    """Convert a size string and its unit to unrounded terabytes. Return null if either is invalid."""
    return to_double(size) * unit_in_tb(unit)


def remaining_capacity(
    capacity_gb: Column, used_gb: Column, legacy_units: bool = False
) -> Column:
    """Return the free disk space in TB.

    ``legacy_units`` reproduces a unit mismatch in earlier reports, which subtracted usage in TB from
    capacity in GB and so showed every disk as nearly empty.
    """
    used = scale_units(used_gb, GB_PER_TB) if legacy_units else used_gb
    return scale_units(capacity_gb - used, GB_PER_TB)


def total(number: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return zeroifnull(F.sum(number))
