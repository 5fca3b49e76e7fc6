"""Strict parsing of JSON and XML strings.

Spark's parsers are permissive: they return partial results for truncated documents and ignore trailing
content. Such responses must be treated as failures, so these functions return null for them.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    forall,
    format_string,
    from_json,
    from_xml,
    get,
    get_json_object,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    to_json,
    transform,
    when,
)

from rackledger.functions.arrays import let

# Placeholder in the tag column for machines whose tags are missing or malformed.
NO_TAGS = "none"

# The field name is randomized so that a payload cannot spoof the end of its envelope.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex[:12]}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mismatch",
}


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse a well-formed JSON object using ``schema``. Return null for any other input.

    Field names are case-sensitive. Fields that are missing or have the wrong type are null.
    """
    parsed = _parse_enveloped(text, schema)
    # Distinguish type mismatches from syntax errors by reparsing with a string field, which accepts any type.
    is_well_formed = let(_parse_enveloped(text, "anything string"), _is_valid_envelope)
    return let(
        parsed,
        lambda envelope: when(
            _is_valid_envelope(envelope) | is_well_formed,
            _unwrap_envelope(envelope).dropFields(_SENTINEL_FIELD),
        ),
    )


def parse_xml_document(text: Column, root: str, schema: str) -> Column:
    """Parse XML into a struct whose ``root`` field has the given ``schema``. Return null for malformed XML.

    Entities are unescaped and values are trimmed. The field is null if the document has a different root element.
    """
    document = regexp_replace(text, r"\A\uFEFF?<\?xml\s[^>]*\?>", "")
    parsed = from_xml(
        concat(lit("<envelope>"), document, lit("</envelope>")),
        f"{root} struct<{schema}>, mismatch string",
        {"columnNameOfCorruptRecord": "mismatch", "excludeAttribute": "true"},
    )
    return when(
        document.rlike(r"(?s)\A\uFEFF?\s*<.*>\s*\z"),
        let(parsed, lambda envelope: when(envelope["mismatch"].isNull(), envelope)),
    )


def compact_json(text: Column) -> Column:
    """Unescape surrogate pairs (characters above U+FFFF) in JSON that Spark extracted from a document."""
    segments = regexp_extract_all(text, lit(r"(?s)(?:\\uD[89A-F]..)++|\\.|[^\\]++"), 0)

    def unescape_surrogates(segment: Column) -> Column:
        decoded = get_json_object(format_string('"%s"', segment), "$")
        return when(segment.startswith(r"\uD"), decoded).otherwise(segment)

    return when(
        text.contains(r"\uD"), array_join(transform(segments, unescape_surrogates), "")
    ).otherwise(text)


def format_tags(text: Column) -> Column:
    """JSON tags ``[{"category": "env", "name": "prod"}]`` as the JSON text ``["<env-prod>"]``.

    Gives :data:`NO_TAGS` unless the text is an array in which every element has both fields.
    """

    def format_label(tag: Column) -> Column:
        return concat(lit("<"), tag["category"], lit("-"), tag["name"], lit(">"))

    def serialize_labels(envelope: Column) -> Column:
        labels = transform(_unwrap_envelope(envelope), format_label)
        return when(
            _is_valid_envelope(envelope, in_array=True) & forall(labels, isnotnull),
            to_json(labels),
        )

    parsed = _parse_enveloped(text, "category string, name string", in_array=True)
    return coalesce(let(parsed, serialize_labels), lit(NO_TAGS))


def _parse_enveloped(text: Column, schema: str, in_array: bool = False) -> Column:
    """Parse a JSON object, or an array of objects, wrapped in a ``[payload, sentinel]`` envelope.

    The sentinel is parsed as the second element only if the input is exactly one well-formed value.
    """
    element_type = f"struct<{schema}, {_SENTINEL_FIELD} boolean>"
    sentinel = f'{{"{_SENTINEL_FIELD}":true}}'
    element_type, sentinel = (
        (f"array<{element_type}>", f"[{sentinel}]")
        if in_array
        else (element_type, sentinel)
    )
    envelope = concat(lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f",{sentinel}]}}"))
    return from_json(
        envelope,
        f"{_SENTINEL_FIELD} array<{element_type}>, mismatch string",
        _STRICT_JSON_OPTIONS,
    )


def _is_valid_envelope(envelope: Column, in_array: bool = False) -> Column:
    sentinel = get(envelope[_SENTINEL_FIELD], 1)[_SENTINEL_FIELD]
    return (get(sentinel, 0) if in_array else sentinel) & envelope["mismatch"].isNull()


def _unwrap_envelope(envelope: Column) -> Column:
    return get(envelope[_SENTINEL_FIELD], 0)
