"""Brute-force reference implementations that compute the expected result of each job.

Jobs expressible in SQL are evaluated by running their SQL spec in DuckDB. The others, which parse
delimited text, workbooks or XML, or traverse graphs of arbitrary depth, are implemented here in plain Python.
"""

import csv
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import cache
from itertools import product
from pathlib import Path
from xml.etree import ElementTree

import duckdb
import numpy as np

from rackledger.loaders.inventory_columns import HOSTS, VMS
from rackledger.loaders.whole_records import DEFAULT_PATHS
from rackledger.sources.cells import MISSING_MARKERS
from rackledger.sources.landing import SCHEMAS
from rackledger.sql_specs import has_spec, build_spec_sql

TODAY = date(2025, 3, 10)
SHARE_APP_IDS_COLUMN = "APP-IDs from Share Descriptions"
NAS_COLUMNS = {
    "Path",
    "Allocated Size",
    "Allocated Unit",
    "Used Size",
    "Used Unit",
    SHARE_APP_IDS_COLUMN,
    "Clients",
    "Cluster",
}


def number(text):
    is_number = text is not None and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_number else None


def integer(text):
    return (
        int(text)
        if text
        and re.fullmatch(r" *[+-]?\d+ *", text, re.ASCII)
        and abs(int(text)) < 2**63
        else None
    )


def moment(text, fmt):
    try:
        parsed = datetime.strptime(text, fmt)
    except (TypeError, ValueError):
        return None
    return parsed if parsed.strftime(fmt) == text else None


def machine(name):
    return (name or "").split(".")[0].strip(" ").lower() or None


def application(app_id):
    return (app_id or "").strip(" ").upper() or None


def words(text):
    return (text or "").split()


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def make_id_content_key(content_column):
    return lambda row: (row.get("file_id", row.get("reply_id")), row[content_column])


def cells_to_record(header, cells):
    record = defaultdict(lambda: None)
    for name, value in reversed(list(zip(header, cells))):
        record[name] = None if value in ("", *MISSING_MARKERS) else value
    return record


def parse_delimited(text, separator=","):
    """Parse delimited text into a header and data rows."""
    reader = csv.reader(
        io.StringIO((text or "").removeprefix("\ufeff"), newline=""),
        delimiter=separator,
    )
    header, *rows = [row for row in reader if row] or [[]]
    return header, rows


def sheets(content, with_times=False):
    """Return each sheet's rows in tab order, or None if corrupt. Dates are serial numbers unless ``with_times``."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
        targets = {
            rel.get("Id"): rel.get("Target")
            for rel in parts["xl/_rels/workbook.xml.rels"]
        }
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError):
        return None

    def extract_text(element):
        return "".join(
            "".join(child.itertext())
            for child in element
            if not child.tag.endswith("rPh")
        )

    def has_date_format(cell):
        styles = parts["xl/styles.xml"]
        format_id = styles.find("{*}cellXfs")[int(cell.get("s"))].get("numFmtId")
        custom_formats = {
            fmt.get("numFmtId"): fmt.get("formatCode")
            for fmt in styles.iterfind(".//{*}numFmt")
        }
        return format_id in (
            "14",
            "15",
            "16",
            "17",
            "22",
        ) or "yy" in custom_formats.get(format_id, "")

    def parse_cell(cell):
        raw_value = cell.findtext("{*}v")
        cell_type = cell.get("t", "n")
        if (
            with_times
            and raw_value
            and cell_type == "n"
            and cell.get("s")
            and has_date_format(cell)
        ):
            return datetime(1899, 12, 30) + timedelta(
                seconds=round(float(raw_value) * 86_400)
            )
        if cell_type == "inlineStr":
            return extract_text(cell[0])
        if cell_type == "s":
            return extract_text(parts["xl/sharedStrings.xml"][int(raw_value)])
        return raw_value and {"n": float, "b": "1".__eq__}.get(cell_type, str)(
            raw_value
        )

    def parse_row(row):
        values_by_index = {
            ord(cell.get("r")[0]) - ord("A"): parse_cell(cell) for cell in row
        }
        return [values_by_index.get(index) for index in range(max(values_by_index) + 1)]

    sheet_paths = (
        next(targets[v] for v in reversed(tab.attrib.values()))
        for tab in parts["xl/workbook.xml"][-1]
    )
    trees = (parts["xl/" + target.removeprefix("/xl/")] for target in sheet_paths)
    return [
        [parse_row(row) for row in tree.iterfind(".//{*}row") if len(row)]
        for tree in trees
    ]


def cell_text(value):
    if isinstance(value, float):
        return np.format_float_positional(value, trim="-")
    return str(value).lower() if isinstance(value, bool) else value


def profile_column(values):
    """Return the inferred type, count, sum and total length in code points of a column's non-null values."""
    texts = [str(cell_text(value)) for value in values]
    if values and all(isinstance(value, datetime) for value in values):
        return "timestamp_ntz", len(texts), None, None
    for data_type, parse in ("bigint", integer), ("double", number):
        if texts and None not in map(parse, texts):
            return data_type, len(texts), float(sum(map(parse, texts))), None
    if texts and {text.lower() for text in texts} <= {"true", "false"}:
        return "boolean", len(texts), None, None
    return "string", len(texts), None, sum(map(len, texts))


def utf16_length(text):
    return len((text or "").rstrip(" ").encode("utf-16-le")) // 2


def to_terabytes(record, column_prefix):
    amount = number(record[f"{column_prefix} Size"])
    unit = record[f"{column_prefix} Unit"]
    if amount is None or unit not in list("bkMGTP"):
        return None
    return amount * 1024 ** "bkMGTP".index(unit) / 1024**4


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def walk_ancestors(node, parents):
    """Follow ``parents`` from ``node``; return the distinct nodes visited and whether a cycle was found."""
    visited = {node: None}
    while (node := parents[node]) in parents:
        if node in visited:
            return list(visited), True
        visited[node] = None
    return list(visited), False


class ExpectedResults:
    """Expected job results for one landing folder."""

    def __init__(self, source: str):
        self.arrow, self.rows = cache(self.arrow), cache(self.rows)
        self.releases, self.backup_answers = cache(self.releases), cache(
            self.backup_answers
        )
        self.database = duckdb.connect()
        for name in SCHEMAS:
            path = Path(source) / f"{name}.parquet"
            self.database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)

    @staticmethod
    def covers(job: str) -> bool:
        return has_spec(job) or hasattr(ExpectedResults, job)

    def of(self, job: str) -> list:
        return self.rows(job) if has_spec(job) else list(getattr(self, job)())

    def arrow(self, name: str):
        return self.database.sql(
            build_spec_sql(name) if has_spec(name) else f"FROM {name}"
        ).to_arrow_table()

    def rows(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def current_vms(self):
        return [vm for vm in self.rows("distinct_vms") if vm["is_current"]]

    def listed(self, listing):
        return list(map(json.loads, self.listed_texts(listing)))

    def listed_texts(self, listing):
        return [
            row["record"]
            for row in self.rows("scan_records")
            if row["listing"] == listing
        ]

    # Delimited exports

    def exports(self, kind):
        for file in self.rows("export_files"):
            if file["export_kind"] == kind:
                yield file, *parse_delimited(
                    file["file_text"], ";" if kind == "clients" else ","
                )

    def shares(self):
        return [
            cells_to_record(header, row)
            for _, header, rows in self.exports("nas")
            for row in rows
        ]

    def share_pairs(self):
        master = group_by(self.rows("nas_master"), lambda row: row["share_path"])
        for share in self.shares():
            yield share, master.get(
                share["Path"], [{"app_id": None, "frame_name": None}]
            )

    def nas_report(self):
        for share, entries in self.share_pairs():
            sizes = [
                size and round(size, 2)
                for size in (
                    to_terabytes(share, "Allocated"),
                    to_terabytes(share, "Used"),
                )
            ]
            for entry in entries:
                for app_id in words(share[SHARE_APP_IDS_COLUMN] or entry["app_id"]) or [
                    None
                ]:
                    for client in words(share["Clients"]) or [None]:
                        yield share["Path"], *sizes, client, share["Cluster"], entry[
                            "frame_name"
                        ], app_id

    database_table_load = nas_report

    def table_change_statements(self):
        rows = list(self.nas_report())
        existing_paths = {None, *(row[0] for row in rows)}
        unexported = (
            entry
            for entry in self.rows("nas_master")
            if entry["share_path"] not in existing_paths
        )
        rows += [
            (entry["share_path"], *[None] * 4, entry["frame_name"], entry["app_id"])
            for entry in unexported
        ]
        for path, allocated, used, *rest, app_id in rows:
            if None in (allocated, used) or used <= allocated:
                yield path, allocated, used, *rest, (
                    "APP-CORE" if app_id == "APP-1" else app_id
                )

    def declared_database_load(self):
        rejected = {
            tuple(row.values())[:3] for row in self.rows("declared_load_rejects")
        }
        max_length = max(
            [
                255,
                *(
                    utf16_length(row["system_display_name"])
                    for row in self.rows("san_report")
                ),
            ]
        )
        tables = {
            "san_report": (self.rows("san_report"), {"system_display_name": max_length})
        }
        for name, widths in (VMS.table, VMS.widths), (HOSTS.table, HOSTS.widths):
            latest_date = max(row["run_date"] for row in self.rows(name))
            snapshot = (
                row for row in self.rows(name) if row["run_date"] == latest_date
            )
            tables[name] = [
                row
                for row in snapshot
                if (name, latest_date, row["resource_id"]) not in rejected
            ], widths
        for name, (rows, widths) in tables.items():
            rows = [
                row
                for row in rows
                if all(utf16_length(row[column]) <= widths[column] for column in widths)
            ]
            fields = (
                field
                for field in self.arrow(name).schema
                if field.name not in ("run_date", "resource_id")
            )
            for position, field in enumerate(fields, 1):
                values = [
                    row[field.name] for row in rows if row[field.name] is not None
                ]
                char_count = (
                    sum(len(value.rstrip(" ")) for value in values)
                    if field.type == "string"
                    else None
                )
                is_indexed = field.name in ("sd_name", "system_display_name")
                yield name, field.name, position, widths.get(
                    field.name
                ), is_indexed, len(rows), len(values), char_count

    def backup_clients(self):
        columns = (
            "Client",
            "Appliance",
            "Storage Unit",
            "Plugin Version",
            "Last Seen",
            "Written GiB",
            "Transport",
        )
        for file, header, rows in self.exports("clients"):
            for record in (
                cells_to_record(header, row)
                for row in rows
                if row[: len(header)] != header
            ):
                yield file["file_id"], *map(record.get, columns), record[
                    "Client"
                ] and record["Client"].split(".")[0]

    def stale_backup_clients(self):
        def get_client_key(row):
            name = (row[1] or "").strip(" ")
            return (
                name
                if re.fullmatch(r"([0-9]{1,3}\.){3}[0-9]{1,3}", name)
                else machine(row[1])
            )

        for key, rows in group_by(self.backup_clients(), get_client_key).items():
            last_seen = max(
                filter(None, (moment(row[5], "%Y-%m-%d %H:%M:%S") for row in rows)),
                default=None,
            )
            if key and (not last_seen or last_seen < datetime(2025, 3, 7, 6)):
                yield key, len({row[2] for row in rows} - {None}), last_seen

    def nas_capacity_rollup(self):
        groups = defaultdict(list, {("total", None, None): []})
        for share, entries in self.share_pairs():
            frames = [
                entry["frame_name"]
                for entry in entries
                if share["Path"] and entry["frame_name"] is not None
            ]
            sizes, cluster = (
                to_terabytes(share, "Allocated"),
                to_terabytes(share, "Used"),
            ), share["Cluster"]
            for key in (
                ("frame", cluster, min(frames, default=None)),
                ("cluster", cluster, None),
                ("total", None, None),
            ):
                groups[key].append(sizes)
        for key, sizes in groups.items():
            over_capacity_count = sum(
                used > allocated
                for allocated, used in sizes
                if None not in (allocated, used)
            )
            yield *key, len(sizes), *(
                sum(pair[i] or 0.0 for pair in sizes) for i in (0, 1)
            ), over_capacity_count

    def nas_folder_usage(self):
        folders = defaultdict(list)
        for share in self.shares():
            segments = [
                segment for segment in (share["Path"] or "").split("/") if segment
            ]
            for depth in range(1, len(segments) + 1):
                folders[tuple(segments[:depth])].append(
                    (depth == len(segments), to_terabytes(share, "Used") or 0.0)
                )
        for segments, shares in folders.items():
            yield "/" + "/".join(segments), len(segments), len(shares), *map(
                sum, zip(*shares)
            )

    def approx_heavy_nas_clients(self):
        mounts = Counter(
            client for share in self.shares() for client in words(share["Clients"])
        )
        return [
            (client, count, mounts.total())
            for client, count in mounts.items()
            if count * 100 >= mounts.total()
        ]

    def app_storage_footprint(self):
        items = [
            ("vm", vm["disk_utilization_tb"], [vm["app_id"]])
            for vm in self.current_vms()
        ]
        for share, entries in self.share_pairs():
            ids = [
                app_id
                for entry in entries
                for app_id in words(share[SHARE_APP_IDS_COLUMN] or entry["app_id"])
            ]
            items.append(("nas", to_terabytes(share, "Used"), ids))
        master = group_by(
            self.rows("san_master"), lambda row: row["storage_group_name"]
        )
        for group in self.listed("groups"):
            ids = [entry["app_id"] for entry in master[group.get("name")]]
            items.append(("san", (group.get("allocated_size") or 0) / 1024**4, ids))
        usage_by_owner = defaultdict(lambda: {"nas": 0.0, "san": 0.0, "vm": 0.0})
        for storage_type, size, ids in items:
            owners = set(map(application, ids)) - {None} or {"UNASSIGNED"}
            for owner in owners:
                usage_by_owner[owner][storage_type] += (size or 0) / len(owners)
        return [
            (owner, *sizes.values(), sum(sizes.values()))
            for owner, sizes in usage_by_owner.items()
        ]

    def master_key_audit(self):
        lookups = {
            "nas_path": (
                [share["Path"] for share in self.shares()],
                "nas_master",
                "share_path",
            ),
            "san_group": (
                [group.get("name") for group in self.listed("groups")],
                "san_master",
                "storage_group_name",
            ),
            "san_server": (
                [host.get("name") for host in self.listed("hosts")],
                "san_master",
                "server_name",
            ),
        }
        for lookup, (join_keys, table, column) in lookups.items():
            source = Counter(join_keys)
            master = Counter(row[column] for row in self.rows(table))
            for key in source | master:
                if not master[key]:
                    yield lookup, key, "unmapped", source[key], 0, 0
                elif not source[key]:
                    yield lookup, key, "stale", 0, master[key], 0
                elif master[key] > 1:
                    yield lookup, key, "repeated", source[key], master[key], source[
                        key
                    ] * (master[key] - 1)

    def san_server_name_suggestions(self):
        master_names = {row["server_name"] for row in self.rows("san_master")}
        for name in (
            {host.get("name") for host in self.listed("hosts")} - master_names - {None}
        ):
            candidates = (
                candidate
                for candidate in master_names
                if machine(name) and machine(candidate)
            )
            distances = (
                (edit_distance(machine(name), machine(candidate)), candidate)
                for candidate in candidates
            )
            matches = sorted(pair for pair in distances if pair[0] <= 1)
            yield name, len(matches), *reversed(matches[0] if matches else (None, None))

    def vm_backup_coverage(self):
        jobs = group_by(self.rows("logged_jobs"), lambda job: job["machine"] or "")
        exported_machines = {machine(row[1]) for row in self.backup_clients()} - {None}
        for vm in self.current_vms():
            vm_jobs = jobs[vm["machine"]]
            end_times = [
                job["finished_at"]
                for job in vm_jobs
                if job["job_status"] == "success" and job["finished_at"]
            ]
            latest = max(end_times, default=None)
            coverage = (
                "unprotected"
                if not latest
                else "stale" if latest < datetime(2025, 3, 8, 6) else "protected"
            )
            is_exported = vm["machine"] in exported_machines
            yield vm["resource_id"], vm["vm_name"], vm["power_state"], len(
                vm_jobs
            ), latest, is_exported, coverage

    def machine_source_reconciliation(self):
        names = (
            [row["vm_name"] for row in self.rows("vm_inventory")],
            [row["name"] for row in self.rows("host_inventory")],
            [
                row["cs_name"]
                for row in self.rows("hardware_assets")
                if row["cs_type"] == "server"
            ],
            [row["host_name"] for row in self.rows("database_assets")],
            [host.get("name") for host in self.listed("hosts")],
            [row[1] for row in self.backup_clients()],
            [row["client_name"] for row in self.rows("backup_log")],
        )
        sources = [set(map(machine, source)) - {None} for source in names]
        for key in set.union(*sources):
            flags = [key in source for source in sources]
            yield key, *flags, sum(flags)

    # Schemaless views

    def view_cells(self):
        def flatten(fields, prefix=""):
            for name, value in fields.items():
                match value:
                    case dict():
                        yield from flatten(value, f"{prefix}{name}.")
                    case list():
                        yield prefix + name, "array", json.dumps(
                            value, ensure_ascii=False, separators=",:"
                        ), None
                    case bool():
                        yield prefix + name, "boolean", json.dumps(value), None
                    case int() | float():
                        yield prefix + name, (
                            "integer" if isinstance(value, int) else "decimal"
                        ), None, float(value)
                    case _:
                        yield prefix + name, (
                            "null" if value is None else "text"
                        ), value, None

        view_rows = [
            row
            for row in self.rows("scan_records")
            if row["source_table"] == "view_pages"
        ]
        entries = [
            (
                row["listing"],
                row["site_id"],
                row["page_no"],
                row["record_no"],
                row["record"],
            )
            for row in view_rows
        ]
        for *record_key, text in sorted(entries):
            if record_key[0] != "catalog" and isinstance(
                record := json.loads(text or "null"), dict
            ):
                yield from ((*record_key, *cell) for cell in flatten(record))

    def view_path_values(self, paths=DEFAULT_PATHS):
        type_names = {
            str: "text",
            int: "integer",
            float: "decimal",
            bool: "boolean",
            list: "array",
            dict: "object",
        }
        for row, path in product(self.rows("scan_records"), paths):
            if row["source_table"] != "view_pages" or row["listing"] == "catalog":
                continue
            nodes = [json.loads(row["record"] or "null")]
            for index, name in re.findall(r"\[(\d+)]|([^.[]+)", path):
                if name:
                    nodes = [
                        value[name]
                        for value in nodes
                        if isinstance(value, dict) and name in value
                    ]
                else:
                    nodes = [
                        value[int(index)]
                        for value in nodes
                        if isinstance(value, list) and value[int(index) :]
                    ]
            for value in nodes:
                value = (
                    float(value)
                    if type(value) is int and not -(2**63) <= value < 2**63
                    else value
                )
                typed_values = [
                    value if type(value) is value_type else None
                    for value_type in (str, int, float, bool)
                ]
                key = (
                    row["listing"],
                    row["site_id"],
                    row["page_no"],
                    row["record_no"],
                    path,
                )
                member_count = len(value) if type(value) in (list, dict) else None
                yield *key, type_names.get(
                    type(value), "null"
                ), *typed_values, member_count

    def view_schema_inference(self):
        types = {
            "integer": "bigint",
            "decimal": "double",
            "decimal integer": "double",
            "boolean": "boolean",
        }
        canonical_names = {}
        for (view, name), cells in group_by(
            self.view_cells(), lambda cell: (cell[0], cell[4])
        ).items():
            value_types = [cell[5] for cell in cells if cell[5] != "null"]
            is_canonical = (
                canonical_names.setdefault((view, name.lower()), name) == name
            )
            yield view, name, types.get(
                " ".join(sorted(set(value_types))), "string"
            ), len(value_types), is_canonical

    def stored_view_table(self):
        derived_columns = {
            ("view_database_assets", "DB_Version_Short"): ("database_assets", "string"),
            ("view_middleware_assets", "SS_Name"): ("middleware_assets", "string"),
            ("view_itassets", "CS_Installation_Date"): (
                "hardware_assets",
                "timestamp_ntz",
            ),
            ("view_itassets", "Assumed HW Expiration Date"): (
                "hardware_assets",
                "timestamp_ntz",
            ),
        }
        types = {
            (view, name): dtype
            for view, name, dtype, _, is_canonical in self.view_schema_inference()
            if is_canonical
        }
        cells = sorted(self.view_cells(), key=lambda cell: (*cell[:4], "." in cell[4]))
        columns = {
            key: [
                cell[6] if cell[7] is None else cell_text(cell[7])
                for cell in column_cells
            ]
            for key, column_cells in group_by(
                cells, lambda cell: (cell[0], cell[4])
            ).items()
            if key in types
        }
        for key, (job, data_type) in derived_columns.items():
            types[key] = data_type
            columns[key] = [
                row[key[1].lower().replace(" ", "_")] for row in self.rows(job)
            ]
        for view, keys in group_by(columns, lambda key: key[0]).items():
            row_count = len(self.listed_texts(view))
            for position, key in enumerate(keys if row_count else [], 1):
                values = [value for value in columns[key] if value is not None]
                yield *key, position, types[key], row_count, len(values), len(
                    set(values)
                )

    # Workbooks

    def typed_file_tables(self):
        ok_replies = [
            row
            for row in self.rows("backup_replies")
            if row["http_status"] == 200 and row["body"] is not None
        ]
        requests = group_by(
            ok_replies,
            lambda row: (row["request_kind"], row["request_key"], row["pass_no"]),
        )
        report_replies = (
            rows
            for (kind, _, pass_no), rows in requests.items()
            if kind == "report" and pass_no in (1, 2)
        )
        reports = [
            max(map(make_id_content_key("body"), rows)) for rows in report_replies
        ]
        sources = {"reports": [parse_delimited(body) for _, body in sorted(reports)]}
        for kind in ("nas", "clients"):
            files = sorted(self.exports(kind), key=lambda export: export[0]["file_id"])
            sources[kind] = [
                (
                    header,
                    [
                        row
                        for row in rows
                        if kind == "nas" or row[: len(header)] != header
                    ],
                )
                for _, header, rows in files
            ]
        for kind, max_sheets in ("storage", 1), ("lifecycle", None):
            workbooks = sorted(
                map(make_id_content_key("file_bytes"), self.rows(f"{kind}_books"))
            )
            tabs = (
                tab
                for _, content in workbooks
                for tab in (sheets(content, with_times=True) or [])[:max_sheets]
            )
            sources[kind] = [(tab[0], tab[1:]) for tab in tabs if tab]
        for source, tables in sources.items():
            records, canonical_names = [
                cells_to_record(header, row) for header, rows in tables for row in rows
            ], {}
            for name in (
                name for header, rows in tables if rows for name in header if name
            ):
                canonical_names.setdefault(name.lower(), name)
            for name in canonical_names.values():
                data_type, *stats = profile_column(
                    [record[name] for record in records if record[name] is not None]
                )
                yield source, name, data_type, len(records), *stats

    def book_records(self, table, max_sheets=None):
        for file in self.rows(table):
            for rows in (sheets(file["file_bytes"]) or [])[:max_sheets]:
                yield from (
                    (file["file_id"], cells_to_record(rows[0], row)) for row in rows[1:]
                )

    def storage_analysis(self):
        for file_id, record in self.book_records("storage_books", 1):
            texts = [
                cell_text(record[name])
                for name in ("Site", "Array", "Model", "Rack Units")
            ]
            sizes = [
                number(cell_text(record[name])) for name in ("Usable TB", "Used TB")
            ]
            in_service = (
                record["In Service"] if isinstance(record["In Service"], bool) else None
            )
            yield file_id, *texts, *sizes, in_service, cell_text(record["Remark"])

    def storage_array_density(self):
        in_service = (row for row in set(self.storage_analysis()) if row[7])
        for model, rows in group_by(in_service, lambda row: row[3]).items():
            sizes = [(number(row[4]) or 0, row[5], row[6]) for row in rows]
            near_full_count = sum(
                used >= usable * 0.85
                for _, usable, used in sizes
                if None not in (usable, used)
            )
            measured = [
                (usable, height)
                for height, usable, _ in sizes
                if height > 0 and usable is not None
            ]
            density = float(np.divide(*np.sum(measured, axis=0))) if measured else None
            yield model, len(rows), near_full_count, *(
                sum(size[i] or 0.0 for size in sizes) for i in (1, 2)
            ), density

    def lifecycle_catalog(self):
        for _, record in self.book_records("lifecycle_books"):
            end = record["End of Support"]
            version = cell_text(record["Version"])
            end = (
                datetime(1899, 12, 30) + timedelta(end)
                if isinstance(end, float)
                else moment(end, "%Y-%m-%d")
            )
            yield {
                "product": cell_text(record["Product"]),
                "version": version,
                "vendor": cell_text(record["Vendor"]),
                "end": end and end.date(),
                "successor": cell_text(record["Successor"]),
                "notes": cell_text(record["Notes"]),
                "short": version and ".".join(version.split(".")[:2]),
            }

    def input_file_audit(self):
        def audit_file(kind, file, tables, required_columns):
            if tables is None:
                return kind, file["file_id"], file["file_name"], False, 0, None
            missing_columns = required_columns - {
                name for rows in tables if rows for name in rows[0]
            }
            row_count = sum(len(rows[1:]) for rows in tables)
            return (
                kind,
                file["file_id"],
                file["file_name"],
                True,
                row_count,
                ",".join(sorted(missing_columns)),
            )

        for kind, required_columns in ("nas", NAS_COLUMNS), ("clients", {"Client"}):
            for file, header, rows in self.exports(kind):
                yield audit_file(
                    kind,
                    file,
                    [[header, *rows]] if file["file_text"] else None,
                    required_columns,
                )
        for file in self.rows("lifecycle_books"):
            yield audit_file("lifecycle", file, sheets(file["file_bytes"]), {"Version"})
        for file in self.rows("storage_books"):
            tables = sheets(file["file_bytes"])
            yield audit_file("storage", file, tables and tables[:1], set())

    def releases(self):
        """Map each (product, short version) to its end-of-support date and successor version."""
        valid_rows = [
            row for row in self.lifecycle_catalog() if row["product"] and row["short"]
        ]
        releases = {}
        for key, rows in group_by(
            valid_rows, lambda row: (row["product"].strip(" ").lower(), row["short"])
        ).items():
            successors = [
                (-(row["end"] or date.min).toordinal(), row["successor"])
                for row in rows
                if row["successor"]
            ]
            end = max((row["end"] for row in rows if row["end"]), default=None)
            releases[key] = end, min(successors)[1] if successors else None
        return releases

    def support(self, product, version):
        end, _ = self.releases().get(
            (product and product.strip(" ").lower(), version), (None, None)
        )
        days_left = end and (end - TODAY).days
        state = (
            "unknown"
            if not end
            else (
                "ended"
                if days_left < 0
                else "ending" if days_left <= 365 else "supported"
            )
        )
        return product, version, end, days_left, state

    def database_end_of_support(self):
        for row in self.rows("database_assets"):
            support = self.support(row["db_product"], row["db_version_short"])
            yield row["asset_id"], row["db_name"], row["app_id"], *support

    def middleware_end_of_support(self):
        for row in self.rows("middleware_assets"):
            version = row["ss_version"] and ".".join(row["ss_version"].split(".")[:2])
            yield row["asset_id"], row["ss_name"], row["app_id"], *self.support(
                row["ss_product"], version
            )

    def database_upgrade_paths(self):
        successors = {
            key: (key[0], successor) for key, (_, successor) in self.releases().items()
        }
        for (
            asset_id,
            _,
            _,
            product,
            version,
            _,
            _,
            state,
        ) in self.database_end_of_support():
            if state == "ended":
                path, _ = walk_ancestors(
                    (product.strip(" ").lower(), version), successors
                )
                candidates = (
                    (key[1], self.releases()[key][0], hops)
                    for hops, key in enumerate(path)
                )
                supported = (
                    candidate
                    for candidate in candidates
                    if candidate[1] and candidate[1] >= TODAY
                )
                yield asset_id, product, version, *next(supported, (None, None, None))

    def vm_os_end_of_support(self):
        releases_by_name = group_by(
            self.releases().items(), lambda release: " ".join(release[0]).lower()
        )
        for vm in self.current_vms():
            os_name = (vm["operating_system"] or "").lower()
            matches = (
                name
                for name in releases_by_name
                if (os_name + " ").startswith((name + " ", name + "."))
            )
            release = max(matches, key=len, default=None)
            end = max(
                (end for _, (end, _) in releases_by_name.get(release, []) if end),
                default=None,
            )
            vm_fields = map(
                vm.get, ("resource_id", "vm_name", "app_id", "operating_system")
            )
            yield *vm_fields, release, end, end and end < TODAY

    def vm_stack_end_of_life(self):
        def get_earliest_by_machine(rows):
            groups = group_by(
                (pair for pair in rows if machine(pair[0]) and pair[1]),
                lambda pair: machine(pair[0]),
            )
            return {key: min(end for _, end in pairs) for key, pairs in groups.items()}

        servers = (
            row for row in self.rows("hardware_assets") if row["cs_type"] == "server"
        )
        hardware = get_earliest_by_machine(
            (row["cs_name"], row["assumed_hw_expiration_date"]) for row in servers
        )
        hosts = (row["host_name"] for row in self.rows("database_assets"))
        databases = get_earliest_by_machine(
            zip(hosts, (row[5] for row in self.database_end_of_support()))
        )
        middleware = get_earliest_by_machine(
            (row[1], row[5]) for row in self.middleware_end_of_support()
        )
        for vm, os_row in zip(self.current_vms(), self.vm_os_end_of_support()):
            expiry = hardware.get(machine(vm["current_host"]))
            end_dates = [
                expiry and expiry.date(),
                os_row[5],
                databases.get(vm["machine"]),
                middleware.get(vm["machine"]),
            ]
            earliest_end = min(filter(None, end_dates), default=None)
            layer = (
                earliest_end
                and ("hardware", "os", "database", "middleware")[
                    end_dates.index(earliest_end)
                ]
            )
            yield *os_row[:3], *end_dates, earliest_end, layer, sum(
                end < TODAY for end in end_dates if end
            )

    def app_lifecycle_exposure(self):
        registered_apps = {
            application(row["app_id"]) for row in self.rows("application_assets")
        }
        databases = group_by(
            self.database_end_of_support(), lambda row: application(row[2])
        )
        vms = group_by(self.vm_os_end_of_support(), lambda row: application(row[2]))
        rows = []
        for key in (registered_apps | set(databases) | set(vms)) - {None}:
            db_ids = {row[0] for row in databases[key]} - {None}
            eol_db_ids = {row[0] for row in databases[key] if row[-1] == "ended"} - {
                None
            }
            eol_vm_count = sum(row[-1] is True for row in vms[key])
            rows.append(
                (
                    key,
                    key in registered_apps,
                    len(db_ids),
                    len(eol_db_ids),
                    len(vms[key]),
                    eol_vm_count,
                )
            )
        return [
            (*row, 1 + sum(other[3] + other[5] > row[3] + row[5] for other in rows))
            for row in rows
        ]

    # Backup reporting service

    def backup_answers(self):
        responses = {}
        for reply in sorted(
            self.rows("backup_replies"), key=lambda reply: reply["reply_id"]
        ):
            kind, body = reply["request_kind"], reply["body"]
            if (
                reply["http_status"] == (201 if kind == "link" else 200)
                and body is not None
            ):
                try:
                    parsed_body = (
                        parse_delimited(body)
                        if kind == "report"
                        else ElementTree.fromstring(body.encode())
                    )
                except ElementTree.ParseError:
                    continue
                responses[kind, reply["request_key"], reply["pass_no"]] = parsed_body
        return responses

    def report(self, link, pass_no):
        header, rows = self.backup_answers().get(("report", link, pass_no), ([], []))
        return [cells_to_record(header, row) for row in rows]

    def backup_report_links(self):
        empty_element = ElementTree.Element("nothing")
        for server in {row["server_name"] for row in self.rows("backup_servers")}:
            nodes = (
                self.backup_answers()
                .get(("nodes", server, 1), empty_element)
                .iterfind("node")
            )
            for node in {node.findtext("id", "").strip() for node in nodes} - {""}:
                link = (
                    self.backup_answers()
                    .get(("link", node, 1), empty_element)
                    .findtext("link", "")
                )
                yield server, node, link.strip() or None

    def backup_passes(self):
        """Yield each server list's name, the links of servers missing from the first pass, and the final records."""
        links = defaultdict(set)
        for server, _, link in self.backup_report_links():
            links[server] |= {link} - {None}
        for name, rows in group_by(
            self.rows("backup_servers"), lambda row: row["server_list"]
        ).items():
            servers = {row["server_name"] for row in rows}
            reports = {
                link: self.report(link, 1)
                for server in servers
                for link in links[server]
            }
            missing_servers = servers - {
                record["Server"] for report in reports.values() for record in report
            }
            for link in (link for server in missing_servers for link in links[server]):
                if ("report", link, 2) in self.backup_answers():
                    reports[link] = self.report(link, 2)
            yield name, {server: links[server] for server in missing_servers}, sum(
                reports.values(), []
            )

    def backup_jobs(self):
        for name, _, jobs in self.backup_passes():
            for job in jobs:
                timestamps = [
                    moment(job[column], "%Y-%m-%d %H:%M:%S")
                    for column in ("Started", "Finished")
                ]
                job_fields = (
                    job["Server"],
                    job["Client"],
                    integer(job["Job ID"]),
                    job["Policy"],
                    job["Level"],
                )
                yield name, *job_fields, job["Status"], *timestamps, integer(
                    job["Size (B)"]
                ), job["Error"]

    def backup_missing_servers(self):
        for name, missing_servers, jobs in self.backup_passes():
            for server, links in missing_servers.items():
                response_count = sum(
                    ("report", link, 2) in self.backup_answers() for link in links
                )
                recovered_count = sum(job["Server"] == server for job in jobs)
                yield name, server, len(
                    links
                ), response_count, recovered_count, not recovered_count

    def stream_backup_reports(self):
        latest_passes = {
            link: pass_no
            for kind, link, pass_no in sorted(self.backup_answers())
            if kind == "report"
        }
        for link, pass_no in latest_passes.items():
            for job in self.report(link, pass_no):
                job_fields = job["Server"], job["Client"], integer(job["Job ID"])
                yield link, pass_no, *job_fields, job["Status"], integer(
                    job["Size (B)"]
                )

    # Graph traversal

    def dependencies(self):
        graph = defaultdict(set)
        for row in self.rows("application_assets"):
            if row["app_id"] is not None:
                graph[row["app_id"]] |= set(json.loads(row["depends_on"] or "[]")) - {
                    None,
                    row["app_id"],
                }
        return {node: graph[node] for node in set(graph).union(*graph.values())}

    def app_dependency_impact(self):
        graph, hops = self.dependencies(), {}
        for start in graph:
            queue = [(start, 0)]
            for node, distance in queue:
                if (start, node) not in hops:
                    hops[start, node] = distance
                    queue += [(neighbor, distance + 1) for neighbor in graph[node]]
        return [
            (start, end, distance, (end, start) in hops)
            for (start, end), distance in hops.items()
            if distance
        ]

    def app_criticality_rank(self):
        graph = self.dependencies()
        node_index = {node: index for index, node in enumerate(graph)}
        transitions = np.zeros((len(graph), len(graph)))
        for node, neighbors in graph.items():
            transitions[
                [node_index[dst] for dst in neighbors or graph], node_index[node]
            ] = 1 / len(neighbors or graph)
        scores = np.linalg.solve(
            np.eye(len(graph)) - 0.85 * transitions,
            np.full(len(graph), 0.15) / len(graph),
        )
        in_degrees = Counter(dst for neighbors in graph.values() for dst in neighbors)
        return [
            (node, in_degrees[node], float(score)) for node, score in zip(graph, scores)
        ]

    def assets(self):
        rows_with_id = (
            row for row in self.rows("hardware_assets") if row["asset_id"] is not None
        )
        return group_by(rows_with_id, lambda row: row["asset_id"])

    def hardware_identity_groups(self):
        assets_by_identifier = defaultdict(set)
        for asset, rows in self.assets().items():
            for row in rows:
                identifiers = [
                    ("name", machine(row["cs_name"])),
                    ("serial", row["cs_serial"]),
                ]
                for kind, value in identifiers + [
                    ("address", value) for value in json.loads(row["addresses"] or "[]")
                ]:
                    assets_by_identifier[kind, (value or "").strip(" ").lower()].add(
                        asset
                    )
        groups = {asset: {asset} for asset in self.assets()}
        for (_, value), assets in assets_by_identifier.items():
            if value not in ("", "unknown") and len(assets) <= 20:
                merged = set().union(*(groups[asset] for asset in assets))
                groups.update(dict.fromkeys(merged, merged))
        return [(asset, min(group), len(group)) for asset, group in groups.items()]

    def hardware_containment(self):
        parents = {
            asset: min(
                (row["parent_id"] for row in rows if row["parent_id"] is not None),
                default=None,
            )
            for asset, rows in self.assets().items()
        }
        ancestor_paths = {asset: walk_ancestors(asset, parents) for asset in parents}
        descendant_counts = Counter(
            ancestor for chain, _ in ancestor_paths.values() for ancestor in chain[1:]
        )
        for asset, (chain, has_cycle) in ancestor_paths.items():
            if has_cycle:
                yield asset, "looped", None, None, None
            else:
                outcome = "rooted" if parents[chain[-1]] is None else "orphaned"
                yield asset, outcome, chain[-1], len(chain) - 1, descendant_counts[
                    asset
                ]

    def hardware_outage_impact(self):
        assets, vms = self.assets(), self.current_vms()
        parents = {
            asset: min(
                (row["parent_id"] for row in rows if row["parent_id"] is not None),
                default=None,
            )
            for asset, rows in assets.items()
        }
        servers = [
            row
            for rows in assets.values()
            for row in rows
            if row["cs_type"] == "server"
        ]
        servers = group_by(servers, lambda row: machine(row["cs_name"]))
        guests = group_by(vms, lambda vm: machine(vm["vm_name"]))
        servers[None] = guests[None] = []
        components = [
            (vm["app_id"], "vms", vm["resource_id"], [vm["current_host"]]) for vm in vms
        ]
        for kind, host_column in ("databases", "host_name"), ("middleware", "ss_name"):
            for row in self.rows(f"{kind.removesuffix('s')}_assets"):
                hosts = [
                    row[host_column],
                    *(vm["current_host"] for vm in guests[machine(row[host_column])]),
                ]
                components.append((row["app_id"], kind, row["asset_id"], hosts))
        app_components = defaultdict(set)
        hosted_components = defaultdict(set)
        for app_id, kind, component_id, hosts in components:
            if application(app_id) and component_id is not None:
                app_components[application(app_id)].add((kind, component_id))
                for server in (
                    server for host in hosts for server in servers[machine(host)]
                ):
                    for asset in walk_ancestors(server["asset_id"], parents)[0]:
                        hosted_components[asset, application(app_id)].add(
                            (kind, component_id)
                        )
        for (asset, app), affected in hosted_components.items():
            counts = (
                sum(kind == category for kind, _ in affected)
                for category in ("vms", "databases", "middleware")
            )
            yield asset, app, *counts, len(
                app_components[app]
            ), affected == app_components[app]

    def backup_restore_chains(self):
        jobs = {
            job["job_id"]: job
            for job in self.rows("logged_jobs")
            if job["job_status"] == "success"
        }
        parents = {
            key: None if job["backup_level"] == "full" else job["parent_job_id"]
            for key, job in jobs.items()
        }
        for job_id in jobs:
            chain, _ = walk_ancestors(job_id, parents)
            is_restorable = jobs[chain[-1]]["backup_level"] == "full"
            total_bytes = sum(jobs[member]["size_bytes"] or 0 for member in chain)
            yield job_id, is_restorable, chain[-1] if is_restorable else None, len(
                chain
            ), total_bytes
