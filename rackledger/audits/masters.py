"""Referential integrity checks between source records and the manually maintained master sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from rackledger.functions.text import machine_key
from rackledger.loaders.nas import parse_share_records
from rackledger.loaders.san import GROUP_VIEW, SERVER_VIEW, read_storage_records
from rackledger.operators.columns import union_by_name
from rackledger.operators.joins import join_summary, find_missing_keys
from rackledger.operators.spelling import join_within_one_edit
from rackledger.scratch import materialize
from rackledger.sources.landing import Landing


def master_key_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find master sheet keys that are missing (``unmapped``), unused (``stale``) or duplicated (``repeated``).

    ``extra_rows`` is the number of rows that a duplicate key adds to the report through join fan-out.
    It is derived from key counts, without running the join.
    """
    landing = Landing(spark, source)
    shares = parse_share_records(landing.payloads("export_files"))
    san_master = landing.table("san_master")
    lookups = {
        "nas_path": (shares, landing.table("nas_master"), "share_path"),
        "san_group": (
            read_storage_records(landing, GROUP_VIEW),
            san_master,
            GROUP_VIEW.key,
        ),
        "san_server": (
            read_storage_records(landing, SERVER_VIEW),
            san_master,
            SERVER_VIEW.key,
        ),
    }
    keys = union_by_name(
        df.selectExpr(
            f"'{lookup}' AS lookup",
            f"{join_key} AS key_value",
            f"{df is master} AS in_master",
        )
        for lookup, (records, master, join_key) in lookups.items()
        for df in (records, master)
    )
    counts = keys.groupBy("lookup", "key_value").agg(
        expr("count_if(NOT in_master) AS source_rows"),
        expr("count_if(in_master) AS master_rows"),
    )
    return counts.filter("source_rows = 0 OR master_rows != 1").selectExpr(
        "lookup",
        "key_value",
        """CASE WHEN master_rows = 0 THEN 'unmapped'
                WHEN source_rows = 0 THEN 'stale'
                ELSE 'repeated' END AS finding""",
        "source_rows",
        "master_rows",
        "source_rows * greatest(master_rows - 1, 0) AS extra_rows",
    )


def san_server_name_suggestions(spark: SparkSession, source: str) -> DataFrame:
    """Suggest the closest master entry for each SAN server name that has no exact match.

    Candidates are the entries within an edit distance of one, ignoring case, domain and whitespace.
    """
    landing = Landing(spark, source)
    master_names = landing.table("san_master").select("server_name").distinct()
    hosts = (
        read_storage_records(landing, SERVER_VIEW)
        .select("server_name")
        .dropna()
        .distinct()
    )
    unmatched = find_missing_keys(hosts, master_names, ["server_name"])
    unmatched = materialize(unmatched.withColumn("asked", machine_key("server_name")))
    master_keys = master_names.groupBy(machine_key("server_name").alias("known")).agg(
        count("*").alias("spellings"), F.min("server_name").alias("suggestion")
    )
    candidates = join_within_one_edit(
        unmatched.select("asked"), master_keys.select("known")
    )
    best_matches = (
        join_summary(candidates, master_keys, "known", "inner")
        .groupBy("asked")
        .agg(
            F.sum("spellings").alias("spellings"),
            F.min(struct("edits", "suggestion")).alias("best"),
        )
    )
    return join_summary(unmatched, best_matches, "asked").selectExpr(
        "server_name",
        "zeroifnull(spellings) AS candidates",
        "best.suggestion",
        "best.edits",
    )
