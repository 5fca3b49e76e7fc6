"""Tests for analytics jobs, using small inputs with hand-computed expected results."""

from datetime import date, datetime

from rackledger.analytics.backup_activity import backup_peak_concurrency
from rackledger.analytics.backup_protection import stale_backup_clients
from rackledger.analytics.machines import cluster_failover_headroom
from rackledger.analytics.outages import hardware_outage_impact
from rackledger.functions.numbers import KB_PER_GB
from tests.comparing import to_sorted_tuples


def test_client_ips_with_same_first_octet_are_distinct_machines(spark, landing):
    lines = [
        "10.0.6.176;a;2025-01-01 00:00:00",
        "10.0.7.17;a;2025-03-10 00:00:00",
        "H1.corp;a;never",
        "h1;b;",
    ]
    landing.export("clients", "\n".join(["Client;Appliance;Last Seen", *lines]))
    stale_df = stale_backup_clients(spark, landing.write())
    assert to_sorted_tuples(stale_df) == [
        ("10.0.6.176", 1, datetime(2025, 1, 1)),
        ("h1", 2, None),
    ]


def test_failover_headroom_counts_only_usable_hosts(spark, landing):
    usable_host = ("connected", "notInMaintenance", 64)
    clusters = {
        "healthy": [usable_host, usable_host],
        "maintained": [usable_host, ("connected", "inMaintenance", 64)],
        "silent": [usable_host, ("notResponding", "notInMaintenance", 64)],
        "unknown": [usable_host, ("connected", "notInMaintenance", None)],
    }
    landing.listing(
        "HostSystem", [f"{cluster}{i}" for cluster in clusters for i in range(2)]
    )
    landing.listing("VirtualMachine", list(clusters))
    for cluster, hosts in clusters.items():
        cluster_props = {"summary|parentCluster": cluster}
        landing.properties(
            cluster, cluster_props | {"summary|runtime|powerState": "Powered On"}
        )
        landing.stats(cluster, {"mem|consumed_average": [8 * KB_PER_GB]})
        for i, (connection, maintenance, memory_gb) in enumerate(hosts):
            state_props = {
                "runtime|connectionState": connection,
                "runtime|maintenanceState": maintenance,
            }
            memory_props = {
                "hardware|memorySize": memory_gb and str(memory_gb * KB_PER_GB)
            }
            landing.properties(
                f"{cluster}{i}", cluster_props | state_props | memory_props
            )
    headroom_df = cluster_failover_headroom(spark, landing.write())
    assert to_sorted_tuples(
        headroom_df.select("cluster", "usable_hosts", "headroom_gb", "survives")
    ) == [
        ("healthy", 2, 56, True),
        ("maintained", 1, -8, False),
        ("silent", 1, -8, False),
        ("unknown", 2, None, None),
    ]


def test_long_running_job_counts_toward_concurrency_on_every_day(spark, landing):
    landing.job(
        1, started_at=datetime(1970, 1, 1, 6), finished_at=datetime(2025, 3, 10)
    )
    landing.job(
        2, started_at=datetime(2025, 3, 9, 2, 30), finished_at=datetime(2025, 3, 9, 4)
    )
    daily_peaks = to_sorted_tuples(
        backup_peak_concurrency(spark, landing.write()).drop("server_name")
    )
    assert len(daily_peaks) == (date(2025, 3, 10) - date(1970, 1, 1)).days
    assert [daily_peaks[0], *daily_peaks[-2:]] == [
        (date(1970, 1, 1), 1, datetime(1970, 1, 1, 6), 18 * 3600),
        (date(2025, 3, 8), 1, datetime(2025, 3, 8), 24 * 3600),
        (date(2025, 3, 9), 2, datetime(2025, 3, 9, 2, 30), 24 * 3600),
    ]


def test_component_reachable_by_multiple_paths_counts_once_per_asset(spark, landing):
    hostnames = {1: "H1.example.com", 2: "h1", 3: "h2"}
    servers = [
        {"Asset_ID": asset_id, "CS_Type": "server", "CS_Name": name, "Parent_ID": 10}
        for asset_id, name in hostnames.items()
    ]
    cyclic_racks = [
        {"Asset_ID": 10 + i, "CS_Type": "rack", "Parent_ID": 10 + (i + 1) % 5}
        for i in range(5)
    ]
    landing.view("view_itassets", servers + cyclic_racks)
    landing.listing("VirtualMachine", ["v"])
    landing.properties("v", {"config|name": "h2", "summary|parentHost": "h1"})
    databases = [
        (7, "app-1", "h2"),
        (7, "APP-1 ", "h1"),
        (8, "APP-2", "h1"),
        (9, "APP-2", "nowhere"),
    ]
    landing.view(
        "view_database_assets",
        [dict(zip(["Asset_ID", "App_ID", "Host_Name"], row)) for row in databases],
    )
    h1_upstream_ids = [1, 2, *range(10, 15)]
    expected = [
        (asset_id, "APP-1", 0, 1, 0, 1, True) for asset_id in [3, *h1_upstream_ids]
    ]
    expected += [(asset_id, "APP-2", 0, 1, 0, 2, False) for asset_id in h1_upstream_ids]
    assert to_sorted_tuples(hardware_outage_impact(spark, landing.write())) == sorted(
        expected
    )
