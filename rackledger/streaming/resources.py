"""Streaming jobs over the monitoring service's replies."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, max_by, struct, when

from rackledger.functions.dates import seconds_between
from rackledger.scratch import materialize
from rackledger.sinks.changes import append_changes, read_current_rows
from rackledger.sinks.warehouse import Warehouse
from rackledger.sources.landing import Landing
from rackledger.sources.resources import (
    RESOURCE_RUN_KEYS,
    decode_replies,
    merge_attributes,
)
from rackledger.streaming.running import (
    CATCH_UP,
    TriggerConfig,
    for_each_numbered_batch,
    run_stream,
)

# Resource state columns supplied by each endpoint.
_STATE_COLUMNS = {
    "properties": ("name", "power_state", "current_host"),
    "stats": ("cpu_usage",),
}


def stream_resource_state(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    state_partitions: int = 0,
) -> DataFrame:
    """Maintain and return the ``resource_state`` table, with each resource's latest name, placement and CPU usage.

    A late retry for an earlier run never overwrites a later run's values. Each batch appends one row per affected
    resource.
    """
    warehouse = Warehouse(spark, target)
    change_log = warehouse.changes("resource_state")
    replies = decode_replies(
        Landing(spark, source).payload_stream(
            "resource_replies", trigger.files_per_batch
        )
    )
    states = replies.selectExpr(
        "resource_id",
        *(
            f"if(endpoint = '{endpoint}', run_date, NULL) AS {endpoint}_run"
            for endpoint in _STATE_COLUMNS
        ),
        *(
            f"if(endpoint = '{endpoint}', reply_id, NULL) AS {endpoint}_reply_id"
            for endpoint in _STATE_COLUMNS
        ),
        "properties['config|name'] AS name",
        "properties['summary|runtime|powerState'] AS power_state",
        "properties['summary|parentHost'] AS current_host",
        "metrics['cpu|usage_average'] AS cpu_usage",
    )

    def write_batch(updates: DataFrame, batch_no: int) -> None:
        append_changes(
            change_log,
            updates.drop(*(f"{endpoint}_reply_id" for endpoint in _STATE_COLUMNS)),
            ["resource_id"],
            batch_no,
        )

    writer = for_each_numbered_batch(_get_latest_states(states), write_batch)
    run_stream(writer, warehouse, "resource_state", trigger, state_partitions)
    return read_current_rows(change_log)


def stream_reply_pairs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    trigger: TriggerConfig = CATCH_UP,
    state_partitions: int = 0,
) -> DataFrame:
    """Pair the properties and stats replies for each resource and run. Return all pairs, including incomplete ones.

    Replies are matched regardless of how far apart they arrive. Each batch appends the merged attributes of the
    affected resources to the ``resource_attributes`` table.
    """
    warehouse = Warehouse(spark, target)
    replies = decode_replies(
        Landing(spark, source).payload_stream(
            "resource_replies", trigger.files_per_batch
        )
    )
    endpoint_replies = replies.selectExpr(
        *RESOURCE_RUN_KEYS,
        "if(endpoint = 'properties', struct(reply_id, fetched_at, properties AS entries), NULL) AS properties",
        "if(endpoint = 'stats', struct(reply_id, fetched_at, metrics AS entries), NULL) AS stats",
    )
    latest_reply_aggs = (
        max_by(endpoint, f"{endpoint}.reply_id").alias(endpoint)
        for endpoint in ("properties", "stats")
    )
    writer = for_each_numbered_batch(
        endpoint_replies.groupBy(*RESOURCE_RUN_KEYS).agg(*latest_reply_aggs),
        partial(_store_reply_pairs, warehouse),
    )
    run_stream(writer, warehouse, "reply_pairs", trigger, state_partitions)
    return read_current_rows(warehouse.changes("reply_pairs"))


def _get_latest_states(states: DataFrame) -> DataFrame:
    def get_latest_reply(endpoint: str) -> Column:
        reply = struct(
            f"{endpoint}_run", f"{endpoint}_reply_id", *_STATE_COLUMNS[endpoint]
        )
        return F.max(when(isnotnull(f"{endpoint}_reply_id"), reply)).alias(endpoint)

    return (
        states.groupBy("resource_id")
        .agg(*map(get_latest_reply, _STATE_COLUMNS))
        .select("resource_id", "properties.*", "stats.*")
    )


def _store_reply_pairs(warehouse: Warehouse, batch: DataFrame, batch_no: int) -> None:
    pairs = materialize(batch)
    attribute_maps = pairs.selectExpr(
        *RESOURCE_RUN_KEYS,
        "properties.entries AS properties",
        "stats.entries AS metrics",
    )
    attributes = merge_attributes(attribute_maps)
    append_changes(
        warehouse.changes("resource_attributes"),
        attributes,
        RESOURCE_RUN_KEYS,
        batch_no,
        changed=pairs,
    )

    gap_seconds = F.abs(
        seconds_between(col("properties.fetched_at"), col("stats.fetched_at"))
    )
    summaries = pairs.withColumn(
        "apart_seconds", gap_seconds.cast("bigint")
    ).selectExpr(
        *RESOURCE_RUN_KEYS,
        "properties.reply_id AS properties_reply_id",
        "stats.reply_id AS stats_reply_id",
        """CASE WHEN stats IS NULL THEN 'properties_only'
                WHEN properties IS NULL THEN 'stats_only'
                ELSE 'both' END AS pairing""",
        "apart_seconds",
        """bigint(size(array_union(coalesce(map_keys(properties.entries), array()),
                                   coalesce(map_keys(stats.entries), array())))) AS attributes""",
    )
    append_changes(
        warehouse.changes("reply_pairs"), summaries, RESOURCE_RUN_KEYS, batch_no
    )
