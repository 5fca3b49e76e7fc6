"""A small edge-case dataset covering ties, cycles, skewed keys, malformed payloads and special characters.

All data is synthetic, and the corruption is intentional.
"""

import random
from datetime import date, datetime, timedelta

from tests.landing_builder import NAS_HEADER, LandingBuilder, build_workbook

RUN_DATES = [date(2025, 3, day) for day in (3, 4, 6, 9)]
HOSTNAMES = [
    "web1",
    "WEB1.corp.example",
    " web1 ",
    "db1",
    "größe.example",
    "🙂",
    "hv1",
    "",
    ".",
    "none",
    None,
]
APP_IDS = ["APP-1", " app-1 ", "APP-2", "APP-3", "unassigned", "", " ", None]
NUMBERS = [
    "4",
    " 4.0 ",
    "1.6777216E7",
    "+.5",
    "-1",
    "NaN",
    "1,024",
    "64 GB",
    "1d",
    "0x10",
    "",
    None,
]
OS_NAMES = [
    "X 7.1.2 (64-bit)",
    "X 7.10",
    "x 7",
    "X 7.1",
    " X 7",
    "X  7",
    "Other",
    "",
    None,
]
TAGS = [
    '[{"category": "env", "name": "prod"}, {"name": "prod", "category": "env"}]',
    '[{"category": "team", "name": "\\u00e9 \\"🙂\\""}]',
    '[{"category": "long", "name": "' + "x" * 500 + '"}]',
    '[{"category": "env"}]',
    '{"category": "env", "name": "prod"}',
    "[{'category': 'env', 'name': 'prod'}]",
    "[] trailing",
    "[]",
    "[1]",
    "null",
    None,
]
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    '{"data": [',
    '{"data": []} trailing',
    '{"data": []}}',
    "{'data': []}",
    None,
]


def build_edge_case_estate(landing: LandingBuilder, seed: int = 0) -> str:
    rng = random.Random(seed)
    for add_rows in (
        _add_resources,
        _add_views,
        _add_block_storage,
        _add_exports,
        _add_workbooks,
        _add_backup_replies,
        _add_backup_log,
    ):
        add_rows(landing, rng)
    return landing.write()


def _add_resources(landing: LandingBuilder, chance: random.Random) -> None:
    pick = chance.choice
    vm_ids = [f"vm{i}" for i in range(30)]
    host_ids = [f"host{i}" for i in range(8)]
    for run_date in RUN_DATES:
        landing.listing(
            "VirtualMachine",
            [*chance.sample(vm_ids, 27), "vm0", "vm0", None],
            run_date=run_date,
        )
        if run_date != RUN_DATES[-1]:
            landing.listing(
                "HostSystem", [*host_ids, "host0", "vm1"], run_date=run_date
            )
        for resource_id in [*vm_ids, *host_ids, "unlisted"]:
            for _ in range(pick([0, 1, 1, 1, 1, 2])):
                properties = [
                    ("config|name", "overwritten"),
                    ("config|name", pick([*HOSTNAMES, "🙂" * 255, "n" * 256])),
                    ("Config|Name", "another case"),
                    (None, "no name"),
                    (
                        "summary|runtime|powerState",
                        pick(["Powered On"] * 6 + ["powered on", "p" * 51, None]),
                    ),
                    ("summary|customTag:AppID|customTagValue", pick(APP_IDS)),
                    ("summary|guest|fullName", pick(OS_NAMES)),
                    (
                        "summary|guest|ipAddress",
                        pick(["192.0.2.1", " 192.0.2.1", "None", "", None]),
                    ),
                    ("summary|parentHost", pick(HOSTNAMES)),
                    ("summary|parentCluster", pick(["a", "A", None])),
                    ("summary|tagJson", pick(TAGS)),
                    ("config|hardware|memoryKB", pick(NUMBERS[:3] * 4 + NUMBERS)),
                    ("config|hardware|numCpu", pick(NUMBERS)),
                    ("hardware|cpuInfo|numCpuCores", pick(NUMBERS)),
                    ("hardware|memorySize", pick(NUMBERS)),
                    ("net|mgmt_address", pick(["a, b", "a,", "a"])),
                    ("cpu|usage_average", pick(NUMBERS)),
                    (
                        "Certificate Summary|ESXi Host Certificate|End Date",
                        pick(_CERTIFICATE_EXPIRY_DATES),
                    ),
                ]
                landing.properties(
                    resource_id, properties[pick([0, 0, 0, 1, 4]) :], run_date=run_date
                )
            for _ in range(pick([0, 1, 1, 1, 1, 2])):
                stats = [
                    ("cpu|usage_average", [99.0]),
                    (
                        "cpu|usage_average",
                        pick([[1.00005, 9.0], [4.99996], [0.5], [2.0], [], [None]]),
                    ),
                    ("mem|consumed_average", [pick([131072.0, 2**25])]),
                    (
                        "guestfilesystem|usage_total",
                        pick([[1024.0], [128.0], [2049.5], []]),
                    ),
                    ("guestfilesystem|capacity_total", pick([[2048.0], []])),
                ]
                fetched_at = datetime(2025, 3, 9, 1, 59, 59, chance.randrange(10**6))
                landing.stats(
                    resource_id,
                    stats[pick([0, 0, 1, 2]) :],
                    run_date=run_date,
                    fetched_at=fetched_at,
                )
            request = {
                "run_date": run_date,
                "resource_id": resource_id,
                "endpoint": pick(["properties", "stats"]),
            }
            landing.add(
                "resource_replies",
                body=pick([*MALFORMED_JSON, "{}"]),
                error_text="cut off",
                **request,
            )
    landing.add(
        "resource_replies", resource_id="vm0", endpoint="events", body={"property": []}
    )
    landing.rows["resource_replies"] += chance.sample(
        landing.rows["resource_replies"], 20
    )

    # The latest run lists no resources, and another site's scan has a missing page and a negative page number.
    landing.listing("VirtualMachine", [None], run_date=date(2025, 3, 10))
    for page_no in (-1, 0, 1, 3, 2**31 - 1):
        body = {"resourceList": [{"identifier": f"page{page_no}"}, {}]}
        landing.add(
            "resource_pages",
            site_id=2,
            resource_kind="VirtualMachine",
            page_no=page_no,
            body=body,
        )
    for body in MALFORMED_JSON:
        landing.add(
            "resource_pages",
            site_id=2,
            resource_kind="VirtualMachine",
            page_no=2,
            body=body,
        )
    landing.add(
        "resource_pages", site_id=3, resource_kind="HostSystem", http_status=None
    )


_CERTIFICATE_EXPIRY_DATES = [
    "2025-06-30T23:59:59Z",
    "2025-03-09T02:30:00Z",
    "2025-02-30T08:15:00Z",
    "2025-06-30",
    None,
]


def _add_views(landing: LandingBuilder, chance: random.Random) -> None:
    pick = chance.choice
    owners = [
        {"Team": "ops", "Contact": {"Email": "ops@corp.example"}},
        {"Contact": {}},
        {},
        None,
    ]
    cyclic_apps = [
        {"App_ID": f"ring{i}", "Depends_On": [f"ring{(i + 1) % 19}"]} for i in range(19)
    ]
    dependencies = [
        ["ring0", None, "ring0"],
        ["APP-1", "APP-2"],
        ["倉庫 🙂", "back\\uD83Dslash"],
        [],
        None,
    ]
    applications = [
        {
            "App_ID": pick(APP_IDS),
            "Depends_On": pick(dependencies),
            "Owner": pick(owners),
        }
        for _ in range(16)
    ]
    landing.view(
        "view_applications",
        [
            {"APP_NAME": "first", "App_Name": "second"},
            *cyclic_apps,
            *applications,
            None,
            5,
        ],
    )

    databases = [
        {
            "Asset_ID": pick([1, 2, 3, 2**53 + 1, None]),
            "DB_Product": pick(["Base", " base ", "Loop", "", None]),
            "DB_Version_Number": pick(
                ["1.0.7", "1.1", "2", "3.0", "4.0", "7.", "", None]
            ),
            "Host_Name": pick(HOSTNAMES),
            "App_ID": pick(APP_IDS),
            "Size_GB": pick([1, 2.5, None]),
            "Listeners": pick([[{"tls": True, "port": 1}], [], None]),
            "Mixed": pick([1, "1", True, {"a.b": {"c": None}}]),
        }
        for _ in range(60)
    ]
    landing.view("view_database_assets", databases)
    descriptions = [
        "Server 7.1 on WEB1.corp.example",
        "on\tdb1",
        "db1",
        "hv1 ",
        "at 192.0.2.1",
        "asset3",
        "",
        None,
    ]
    middleware = [
        {"SS_Name": name, "SS_Product": "BASE", "SS_Version": pick(["1.0.1", "9"])}
        for name in descriptions
    ]
    landing.view("view_middleware_assets", middleware * 2)

    dates = [
        "03/04/2020",
        "29-2-2020 10:11:12",
        "2020-03-08T02:30:00",
        "31/02/2021",
        "3/4-2020",
        "2020-3-8",
        None,
    ]
    parent_ids = {asset_id: asset_id - 1 for asset_id in range(1, 40)} | {
        0: None,
        40: 41,
        41: 42,
        42: 40,
        43: 40,
        44: 44,
    }
    hardware = [
        {
            "Asset_ID": asset_id,
            "Parent_ID": parent_ids.get(asset_id, pick([None, 5, 45, 999])),
            "CS_Name": f"asset{asset_id // 2}" if asset_id < 30 else pick(HOSTNAMES),
            "CS_Serial": (
                f" SN{(asset_id + 1) // 2} "
                if asset_id < 30
                else pick(["Unknown", "asset1", "", None])
            ),
            "CS_Type": pick(["server", "Server", None]),
            "CS_Installation_Date": pick(dates),
            "Cost": pick([100, 0.5, None]),
            "Addresses": ["everyone", None] if asset_id < 45 else None,
        }
        for asset_id in [*range(60), *range(55, 60)]
    ]
    landing.view(
        "view_itassets",
        [*chance.sample(hardware, len(hardware)), hardware[0], {"CS_Name": "hv1"}],
    )
    catalog_entries = [
        {"viewName": name}
        for name in ("view_itassets", "VIEW_ITASSETS", "view_failed", "catalog", None)
    ]
    landing.view("catalog", catalog_entries)
    landing.add(
        "view_pages",
        view_name="view_failed",
        http_status=500,
        body={"data": [{"a": 1}]},
    )


def _add_block_storage(landing: LandingBuilder, chance: random.Random) -> None:
    pick = chance.choice
    groups = ["sg_default", "sg1", "SG1", "", None]
    sizes = [2**37, 3 * 2**37, 2**41, None]
    servers = ["web1", "aab", "hv1", None]
    for page_no, next_page in enumerate(["1", "2", "", "4"]):
        results = [
            {"name": pick(groups), "total_size": pick(sizes), "allocated_size": 2**37}
            for _ in range(12)
        ]
        body = {
            "results": [] if page_no == 1 else results,
            "paging": {"next": next_page},
        }
        landing.add("san_pages", endpoint="groups", page_no=page_no, body=body)
    names = [*servers * 6, "ab", "aaab", "aba", "Web2.corp.example", "🙃", "b", ".", ""]
    hosts = [
        {
            "name": name,
            "san_capacity_bytes": pick(sizes),
            "used_san_capacity_bytes": 2**37,
        }
        for name in names
    ]
    for page_no in (0, 1):
        landing.add(
            "san_pages", endpoint="hosts", page_no=page_no, body={"data": hosts}
        )
    for server in [*servers * 5, *HOSTNAMES]:
        landing.add(
            "san_master",
            storage_group_name=pick(["sg_default", "sg1", "gone", None]),
            server_name=server,
            system_display_name=pick(["WEB1  ", " hv1", "d" * 300, "", None]),
            app_id=pick(APP_IDS),
            total_size_tb=pick([float("nan"), 1.0, None]),
        )


def _add_exports(landing: LandingBuilder, chance: random.Random) -> None:
    pick = chance.choice
    paths = [
        "/ifs/data",
        "/ifs//data/",
        "ifs/Data/a b",
        '"/ifs/a,""b""\n"',
        "/",
        "N/A",
        "",
    ]
    sizes = [
        "2.675,T",
        "128,G",
        "0.005,T",
        "1.015,T",
        "2,P",
        "1,b",
        "-3,M",
        "5,K",
        "many,T",
        ",T",
        "7,",
    ]
    list_values = [
        "APP-1 app-1",
        '"APP-2\nAPP-3"',
        "a\N{NO-BREAK SPACE}b\tb\N{IDEOGRAPHIC SPACE}",
        " ",
        "null",
        "",
    ]
    lines = [
        ",".join(
            map(pick, [paths, sizes, sizes, list_values, list_values, ["c1", "c2", ""]])
        )
        for _ in range(60)
    ]
    landing.export("nas", NAS_HEADER + "\n".join(lines))
    landing.export(
        "nas",
        '\ufeff"Cluster",Path,Path\r\n\r\nc1\r\n,\r\n \r\nc"2,"/x"y,z,beyond\r\nc3,"/never closed\n',
    )
    header = "Client;Appliance;Last Seen"
    last_seen_values = [
        "2025-03-09 02:30:00",
        "2025-03-01 00:00:00",
        "2025-3-9 1:00:00",
        "never",
    ]
    clients = [
        f'{name or "NA"};"a;{i % 2}";{pick(last_seen_values)}'
        for i, name in enumerate(HOSTNAMES)
    ]
    landing.export(
        "clients",
        "\n".join(
            [
                header,
                *clients,
                header,
                header + ";more",
                "Client;Appliance",
                "Client;x;y",
            ]
        ),
    )
    for kind in ("nas", "clients", "other"):
        for text in (None, "", "\n", "\ufeff", "Unknown\n1"):
            landing.export(kind, text)
    for path in ["/ifs/data"] * 3 + ["/", "/gone", None, None]:
        landing.add(
            "nas_master",
            share_path=path,
            app_id=pick(["APP-1 APP-4", "", None]),
            frame_name=pick("fF"),
        )


def _add_workbooks(landing: LandingBuilder, chance: random.Random) -> None:
    storage_arrays = [
        ["Model", "Usable TB", None, "Used TB", "Rack Units", "In Service", "Extra"],
        ["m1", 100.0, "under no header", " 90 ", 2.0, True, "kept in the table"],
        ["m1", "1e2", None, "n/a", 1e-7, True],
        [],
        ["", "lots", None, 1, 1e21, "true"],
        [None, None, None, None, None, True],
    ]
    for shared_strings in (False, True):
        landing.add(
            "storage_books",
            file_bytes=build_workbook(
                storage_arrays, [["scribble"], [1]], shared_strings=shared_strings
            ),
        )
    landing.add("storage_books", file_bytes=build_workbook([], storage_arrays))
    releases = [
        ["Version", "Product", "End of Support", "Successor"],
        ["1.0.1", "Base", "2020-01-01", "9.9"],
        ["1.0.2", " BASE", 44000.75, "1.1"],
        ["1.0.3", "Base", None, "0.1"],
        [1.1, "Base", "TBD", 2.0],
        [2, "Base", "2025-03-09", "3.0"],
        ["3.0", "Base", "2025-03-10", "1.0"],
        ["4.0", "Base", "2021-02-03", "5.0"],
        ["1.0", "Loop", "2021-02-30", "1.1"],
        ["1.1", "Loop", "2021-01-01", "1.0"],
        ["2", "Loop", "2026-03-11"],
    ]
    os_releases = [
        ["Product", "Version", "End of Support"],
        ["X ", 7, "2030-01-01"],
        ["x", "7.1.9", "2020-01-01"],
    ]
    landing.add(
        "lifecycle_books",
        file_bytes=build_workbook(
            releases, [], os_releases, [["Product"], ["Planned"]]
        ),
    )
    landing.add("lifecycle_books", file_bytes=build_workbook([["Product"]]))
    for table in ("storage_books", "lifecycle_books"):
        for content in (
            None,
            b"",
            b"no workbook",
            build_workbook(storage_arrays)[: -chance.randrange(30, 200)],
        ):
            landing.add(table, file_bytes=content)


def _add_backup_replies(landing: LandingBuilder, chance: random.Random) -> None:
    header = "Job ID,Server,Started,Size (B),Error\n"
    nodes_by_server = {
        "bk1": ["n1", " n1 ", ""],
        "bk2": ["n2", "n1"],
        "BK3": ["n3"],
        "bk4": ["n4", "n5", "n6"],
        "bk5": [],
    }
    for server, node_ids in nodes_by_server.items():
        body = "".join(f"<node><id>{node}</id></node>" for node in node_ids)
        landing.backup_reply(
            "nodes", server, f'<?xml version="1.0"?>\n<nodes>{body}<node/></nodes>'
        )
        for malformed_xml in (
            "<nodes><node><id>lost</id></node>",
            "<nodes/>trailing",
            "",
            None,
        ):
            landing.backup_reply("nodes", server, malformed_xml)
        landing.backup_reply("nodes", server, "<nodes/>", pass_no=2)
        landing.add("backup_servers", server_name=server, server_list="agent")
    for server, server_list in [
        ("bk1", "image"),
        ("bk1", "image"),
        ("silent", "image"),
        ("silent", "other/list"),
    ]:
        landing.add("backup_servers", server_name=server, server_list=server_list)
    for node in ("n1", "n2", "n3", "n4"):
        landing.backup_reply(
            "link", node, f"<report><link>\n {node}?a&amp;b </link></report>"
        )
    landing.backup_reply(
        "link", "n5", "<report><link>n5</link></report>", http_status=200
    )
    landing.backup_reply("link", "n6", "<report><link> </link></report>")
    reports = [
        (
            "n1",
            1,
            header
            + '1,bk1,2025-03-09 02:30:00, 5 ,"two\r\nlines"\n1.0,bk1,2025-03-09,1e3\n',
        ),
        ("n1", 2, header + "99999999999999999999,bk1,2025-02-30 00:00:00,N/A\n"),
        ("n2", 1, header),
        ("n2", 2, "Server,Files\nbk2,7\nbk2,7\n"),
        ("n3", 1, header + "3,bk3\n"),
        ("n3", 2, ""),
        ("n4", 3, header + "4,bk4\n"),
    ]
    for node, pass_no, text in chance.sample(reports, len(reports)):
        landing.backup_reply(
            "report", f"{node}?a&b", header + "0,replaced\n", pass_no=pass_no
        )
        landing.backup_reply(
            "report",
            f"{node}?a&b",
            text,
            pass_no=pass_no,
            fetched_at=datetime(2025, 3, pass_no),
        )
        landing.backup_reply(
            "report",
            f"{node}?a&b",
            "busy",
            pass_no=pass_no,
            http_status=chance.choice([503, None]),
        )


def _add_backup_log(landing: LandingBuilder, chance: random.Random) -> None:
    pick = chance.choice
    for job_id in range(900):
        # Skew a third of the jobs to one client, many starting within a few hours or at the same timestamp.
        is_hot_key = job_id % 3 == 0
        minutes = (
            pick([10, 10, 10, 60]) * chance.randrange(24)
            if is_hot_key
            else 30 * chance.randrange(-600, 80)
        )
        started_at = datetime(2025, 3, 8, 23) + timedelta(
            minutes=minutes, microseconds=pick([0, 0, 0, 1, 999_999])
        )
        duration = timedelta(seconds=pick([-5, 0, 0.4, 600, 3600, 3600, 200_000]))
        for report_index in range(pick([1, 1, 2, 3])):
            landing.job(
                job_id,
                pick(
                    ["success"] * 4
                    + ["failed"] * 3
                    + ["missed", "missed", "running", "SUCCESS", None]
                ),
                server_name="bk1" if is_hot_key else pick(["bk1", "bk2", "bk3"]),
                client_name="web1" if is_hot_key else pick(HOSTNAMES),
                policy_name=pick(["gold", None]),
                backup_level=pick(["full", "incremental", None]),
                parent_job_id=pick([job_id - 1, job_id - 3, job_id + 1, job_id, None]),
                started_at=pick([started_at] * 20 + [None]),
                finished_at=pick([started_at + duration] * 9 + [None]),
                size_bytes=pick([0, -1, 20, 100, 100, 101, 500, 501, 2**40, None]),
                error_text=pick(
                    [
                        'Disk  12\t"full", 3 \r\nmore',
                        'disk 7 "FULL", 40',
                        "\nsecond",
                        " é🙂 ",
                        "",
                        None,
                    ]
                ),
                reported_at=datetime(2025, 2, 26, 6)
                + timedelta(days=pick([0, 1, 5, 6, 13]), minutes=report_index),
            )
    # Add a 70-job chain rooted at a full backup, and a 12-job chain that leads into a 5-job cycle.
    parent_ids = {
        child_id: child_id - 1 for child_id in [*range(1000, 1070), *range(2000, 2017)]
    } | {2000: 2004}
    for job_id, parent_id in parent_ids.items():
        level = "full" if job_id == 1000 else "log"
        landing.job(
            job_id,
            parent_job_id=parent_id,
            backup_level=level,
            size_bytes=job_id,
            client_name="chains",
        )
    landing.rows["backup_log"] += chance.sample(landing.rows["backup_log"], 50)
