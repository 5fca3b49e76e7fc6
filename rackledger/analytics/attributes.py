"""Extract and profile all resource attributes from the monitoring service, beyond the inventory columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    length,
)

from rackledger.functions.numbers import is_number
from rackledger.sources.landing import Landing
from rackledger.sources.resources import merge_attributes, build_resource_maps

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def resource_attributes(spark: SparkSession, source: str) -> DataFrame:
    """Parse all properties and latest metrics into one row per run, resource and attribute."""
    return merge_attributes(
        build_resource_maps(Landing(spark, source).payloads("resource_replies"))
    )


def approx_attribute_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each property per run to detect properties that become missing, empty or non-numeric.

    Only ``distinct_values`` is approximate; it is estimated with a HyperLogLog sketch.
    """
    responses = (
        Landing(spark, source)
        .payloads("resource_replies")
        .filter("endpoint = 'properties'")
    )
    properties = build_resource_maps(responses).select(
        "run_date", explode("properties").alias("name", "value")
    )
    # The sketch ignores empty strings, which count as a distinct value here and are added back below.
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("value", _HLL_LG_CONFIG_K))
    return properties.groupBy("run_date", "name").agg(
        count("*").alias("resources"),
        expr("count_if(value != '') AS filled"),
        count_if(is_number(col("value"))).alias("numeric_values"),
        F.max(length("value")).alias("max_length"),
        (approx_distinct + expr("least(count_if(value = ''), 1)")).alias(
            "distinct_values"
        ),
    )
