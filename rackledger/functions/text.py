"""String expressions for names, versions and delimited lists. All functions propagate nulls."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    nullif,
    regexp_extract_all,
    substring_index,
    trim,
    upper,
)


def short_hostname(name: Column | str) -> Column:
    """Return the substring before the first dot. For an IP address, this is the first octet."""
    return substring_index(name, ".", 1)


def is_ip_address(name: Column | str) -> Column:
    """Check whether the trimmed string is in IPv4 dotted-quad format. Octet ranges are not validated."""
    return trim(name).rlike(r"\A[0-9]{1,3}(?:\.[0-9]{1,3}){3}\z")


def host_from_text(description: Column | str) -> Column:
    """The short name of the host that a description ends with, as in "Server 7.1 on h1.example.com"."""
    return short_hostname(substring_index(description, " ", -1))


def last_list_item(items: Column | str) -> Column:
    """Return the last item of a comma-separated list, untrimmed."""
    return substring_index(items, ",", -1)


def short_version(version: Column | str) -> Column:
    """Truncate a version to major.minor: 19.3.0.1 becomes 19.3."""
    return substring_index(version, ".", 2)


def tokens(text: Column | str) -> Column:
    """Split a string into tokens on Unicode whitespace, keeping duplicates."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def folded(text: Column | str) -> Column:
    """Trim and lowercase a string for comparing manually entered values."""
    return lower(trim(text))


def machine_key(name: Column | str) -> Column:
    """Normalize a machine name into a join key shared by all sources. Return null if the result is empty."""
    return null_if_empty(folded(short_hostname(name)))


def app_key(app_id: Column | str) -> Column:
    """Normalize an application ID into a join key shared by all sources. Return null if the result is empty."""
    return null_if_empty(upper(trim(app_id)))
