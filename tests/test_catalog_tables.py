import pytest

from rackledger.errors import LoadError
from rackledger.filesystem import Location
from rackledger.plans.catalog_tables import catalog_table_publish
from rackledger.sinks.catalog import BYTES_PER_BUCKET, CatalogTable, choose_bucket_count
from rackledger.sinks.warehouse import Warehouse
from tests.comparing import get_executed_plan, settings, to_sorted_tuples
from tests.landing_builder import LandingBuilder


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("published")
    landing = LandingBuilder(base_dir / "landing")
    target = str(base_dir / "it's a target")
    hosts = {"a": "h1.example.com", "b": "h1", "c": "H2", "d": None, "long": "h" * 256}
    landing.listing("HostSystem", list(hosts))
    for resource_id, name in hosts.items():
        landing.properties(resource_id, {"config|name": name})
    display_names = ["h1", "h2", None, "🙂" * 300 + " " * 9]
    landing.add(
        "san_pages",
        endpoint="hosts",
        body={"data": [{"name": f"s{i}"} for i in range(4)]},
    )
    for i, name in enumerate(display_names):
        landing.add(
            "san_master",
            server_name=f"s{i}",
            storage_group_name="g",
            system_display_name=name,
        )
    return to_sorted_tuples(
        catalog_table_publish(spark, landing.write(), target, "books")
    ), Warehouse(spark, target)


def test_quarantines_oversized_values_and_publishes_valid_rows(published):
    table_summaries, warehouse = published
    assert table_summaries == [
        ("host_inventory", "sd_name", 255, 4, 2, 2),
        ("san_report", "system_display_name", 300, 4, 3, 1),
        ("vm_inventory", "vm_name", 255, 0, 0, None),
    ]
    assert to_sorted_tuples(
        warehouse.quarantine("host_inventory").read().select("sd_name")
    ) == [("h" * 256,)]


def test_published_table_enforces_length_limit_on_insert(spark, published):
    insert_sql = "INSERT INTO books.vm_inventory (power_state) SELECT repeat('é', int(id)) FROM range(49, {}, 1, 3)"
    spark.sql(insert_sql.format(51))
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.newSession().sql(insert_sql.format(52))
    assert to_sorted_tuples(
        spark.sql("SELECT length(power_state) FROM books.vm_inventory")
    ) == [(49,), (50,)]


def test_bucketed_join_avoids_shuffle_and_lookup_prunes_buckets(spark, published):
    spark.sql("INSERT INTO books.san_report (system_display_name) VALUES ('H2')")
    join_clause = (
        "books.host_inventory JOIN books.san_report ON sd_name = system_display_name"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = spark.sql(f"SELECT sd_name FROM {join_clause}")
        assert to_sorted_tuples(joined_df) == [
            ("H2",),
            ("h1",),
            ("h1",),
        ] and "Exchange" not in get_executed_plan(joined_df)
    lookup_df = spark.table("books.host_inventory").filter("sd_name = 'h1'")
    assert (
        lookup_df.count() == 2
        and "SelectedBucketsCount: 1 out of 16"
        in get_executed_plan(lookup_df.groupBy("sd_name").count())
    )


def test_table_is_replaced_only_on_successful_load(spark, target):
    table = CatalogTable(spark, "default", "replaced")
    location = Location(spark, target)
    for row_count in (3, 10):
        table.replace(
            spark.range(row_count).selectExpr("string(id) AS `the key`"),
            location,
            {"the key": 1},
            "the key",
            4,
        )
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        table.replace(
            spark.range(11).selectExpr("string(id) AS key"),
            location,
            {"key": 1},
            "key",
            4,
        )
    assert (
        table.read().count() == 10
        and table.widths() == {"the key": 1}
        and len(table.read().inputFiles()) <= 4
    )
    assert [
        entry.name for entry in spark.catalog.listTables("default", "replaced*")
    ] == ["replaced"]


def test_skewed_key_is_written_by_multiple_tasks(spark, target):
    table = CatalogTable(spark, "default", "skewed")
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr("id", "'hot' AS key")
    size_options = (
        "advisoryPartitionSizeInBytes",
        "coalescePartitions.minPartitionSize",
    )
    with settings(
        spark, {f"spark.sql.adaptive.{option}": "100k" for option in size_options}
    ):
        table.replace(skewed_df, Location(spark, target), {}, "key", 4)
    assert len(table.read().inputFiles()) > 1


def test_replace_rejects_managed_table(spark, target):
    spark.range(3).write.saveAsTable("managed")
    with pytest.raises(LoadError, match="managed table"):
        CatalogTable(spark, "default", "managed").replace(
            spark.range(1), Location(spark, target), {}, "id", 4
        )
    assert spark.table("managed").count() == 3


def test_bucket_count_scales_with_table_size():
    assert [
        choose_bucket_count(size * BYTES_PER_BUCKET) for size in (0, 15, 100, 10**9)
    ] == [16, 16, 128, 2**16]
