"""Extract the monitoring service's resources for each run, along with their properties and metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    json_tuple,
    map_contains_key,
    map_filter,
    map_from_entries,
    max_by,
    transform_values,
    when,
)

from rackledger.functions.arrays import deduplicate_by_name
from rackledger.functions.numbers import to_double
from rackledger.functions.payloads import parse_json_object
from rackledger.operators.rows import with_expensive_column

RESOURCE_RUN_KEYS = ("run_date", "resource_id")
ENDPOINTS = ("properties", "stats")

_BODY_SCHEMA = """
    property array<struct<name string, value string>>,
    `values` array<struct<`stat-list` struct<
        stat array<struct<statKey struct<key string>, data array<string>>>>>>
"""


def extract_listed_resources(records: DataFrame, *columns: str) -> DataFrame:
    """Select ``run_date``, ``resource_id`` and ``columns`` from records with an identifier. Duplicates are kept."""
    resources = records.select(
        "run_date", json_tuple("record", "identifier").alias("resource_id"), *columns
    )
    return resources.filter("resource_id IS NOT NULL")


def decode_replies(replies: DataFrame) -> DataFrame:
    """Return the valid replies with each body parsed into a ``properties`` or ``metrics`` map.

    The other map is null. A metric's value is its first sample. For duplicate names, the last entry
    is kept. The transformation is stateless, so it supports both batch and streaming DataFrames.
    """
    successful_df = replies.filter(
        (col("http_status") == 200) & col("endpoint").isin(*ENDPOINTS)
    )
    parsed_df = with_expensive_column(
        successful_df, "body", parse_json_object(col("body"), _BODY_SCHEMA)
    )
    entries = parsed_df.filter("body IS NOT NULL").selectExpr(
        *RESOURCE_RUN_KEYS,
        "endpoint",
        "reply_id",
        "fetched_at",
        "if(endpoint = 'properties', coalesce(body.property, array()), NULL) AS properties",
        """if(endpoint = 'stats',
              transform(coalesce(get(body.`values`, 0).`stat-list`.stat, array()),
                        stat -> struct(stat.statKey.key AS name, get(stat.data, 0) AS value)),
              NULL) AS metrics""",
    )
    properties, samples = (
        map_from_entries(deduplicate_by_name(col(name)))
        for name in ("properties", "metrics")
    )
    metrics = transform_values(samples, lambda name, sample: to_double(sample))
    return entries.withColumns({"properties": properties, "metrics": metrics})


def latest_reply_value(value: Column | str, endpoint: str) -> Column:
    """Return an aggregate expression that takes ``value`` from the endpoint's decoded reply with the highest id."""
    return max_by(value, when(col("endpoint") == endpoint, col("reply_id")))


def build_resource_maps(
    replies: DataFrame, names: Sequence[str] | None = None
) -> DataFrame:
    """Return ``properties`` and ``metrics`` per run and resource with a valid reply. A failed endpoint's map is null.

    If ``names`` are given, all other attributes are dropped before the shuffle.
    """

    def filter_attributes(map_column: str) -> Column:
        return (
            col(map_column)
            if names is None
            else map_filter(map_column, lambda name, value: name.isin(*names))
        )

    return (
        decode_replies(replies)
        .groupBy(*RESOURCE_RUN_KEYS)
        .agg(
            latest_reply_value(filter_attributes("properties"), "properties").alias(
                "properties"
            ),
            latest_reply_value(filter_attributes("metrics"), "stats").alias("metrics"),
        )
    )


def merge_attributes(resources: DataFrame) -> DataFrame:
    """Explode ``properties`` and ``metrics`` into one row per name. A metric overrides a property of the same name."""
    entries = resources.selectExpr(
        *RESOURCE_RUN_KEYS,
        """inline(concat(
               transform(
                   filter(coalesce(map_entries(properties), array()),
                          entry -> metrics IS NULL OR NOT map_contains_key(metrics, entry.key)),
                   entry -> struct(entry.key AS name, 'property' AS origin,
                                   entry.value AS value_text, double(NULL) AS value_number)),
               transform(
                   coalesce(map_entries(metrics), array()),
                   entry -> struct(entry.key AS name, 'metric' AS origin,
                                   string(NULL) AS value_text, entry.value AS value_number))))""",
    )
    return entries.withColumn(
        "value_number", coalesce("value_number", to_double(col("value_text")))
    )


def pivot_attributes(
    replies: DataFrame, properties: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Pivot the requested attributes into columns, with one row per run and resource that has a valid reply.

    ``properties`` become strings. ``metrics`` become doubles and fall back to the property of the same name
    if the resource has no such metric. All other attributes are dropped before the single shuffle.
    """
    if not metrics:
        replies = replies.filter("endpoint = 'properties'")
    properties_col = col("properties")
    metrics_col = col("metrics")
    property_values = array(*(properties_col[name] for name in (*properties, *metrics)))
    selected_metrics = map_filter(metrics_col, lambda name, sample: name.isin(*metrics))
    pruned_df = decode_replies(replies).withColumns(
        {"properties": property_values, "metrics": selected_metrics}
    )
    resources = pruned_df.groupBy(*RESOURCE_RUN_KEYS).agg(
        latest_reply_value(properties_col, "properties").alias("properties"),
        latest_reply_value(metrics_col, "stats").alias("metrics"),
    )
    values = [properties_col[index] for index in range(len(properties))] + [
        when(map_contains_key(metrics_col, name), metrics_col[name]).otherwise(
            to_double(properties_col[index])
        )
        for index, name in enumerate(metrics, start=len(properties))
    ]
    return resources.select(*RESOURCE_RUN_KEYS, *values).toDF(
        *RESOURCE_RUN_KEYS, *properties, *metrics
    )
