"""Builds small landing directories from synthetic test data."""

import io
import itertools
import json
import zipfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq

from rackledger.sources.landing import SCHEMAS

RUN_DATE = date(2025, 3, 9)
NOON = datetime(2025, 3, 9, 12)
NAS_HEADER = "Path,Allocated Size,Allocated Unit,Used Size,Used Unit,APP-IDs from Share Descriptions,Clients,Cluster\n"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


class LandingBuilder:
    """Buffers rows by table. Each ``write`` flushes the buffered rows to a new Parquet file per table."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.rows = defaultdict(list)
        self.ids = itertools.count(1)

    def write(self) -> str:
        for name, columns in SCHEMAS.items():
            folder = self.folder / f"{name}.parquet"
            if self.rows[name] or not folder.exists():
                fields = (column.split() for column in columns.split(", "))
                schema = pa.schema(
                    {field: _ARROW_TYPES[data_type] for field, data_type in fields}
                )
                folder.mkdir(parents=True, exist_ok=True)
                arrow_table = pa.Table.from_pylist(self.rows.pop(name), schema)
                pq.write_table(
                    arrow_table, folder / f"part-{next(self.ids):06d}.parquet"
                )
        return str(self.folder)

    def add(self, table: str, **values) -> None:
        row_id = next(self.ids)
        defaults = {
            "reply_id": row_id,
            "file_id": row_id,
            "file_name": f"file-{row_id}",
            "site_id": 1,
            "run_date": RUN_DATE,
            "page_no": 0,
            "pass_no": 1,
            "http_status": 200,
            "fetched_at": NOON,
            "modified_at": NOON,
        }
        if isinstance(values.get("body"), dict):
            values["body"] = json.dumps(values["body"])
        self.rows[table].append(defaults | values)

    def listing(self, kind: str, identifiers: list, **values) -> None:
        for page_no, page in enumerate(
            [[{"identifier": identifier} for identifier in identifiers], []]
        ):
            self.add(
                "resource_pages",
                resource_kind=kind,
                page_no=page_no,
                body={"resourceList": page},
                **values,
            )

    def properties(self, resource_id: str, pairs, **values) -> None:
        pairs = pairs.items() if isinstance(pairs, dict) else pairs
        body = {"property": [{"name": name, "value": value} for name, value in pairs]}
        self.add(
            "resource_replies",
            resource_id=resource_id,
            endpoint="properties",
            body=body,
            **values,
        )

    def stats(self, resource_id: str, pairs, **values) -> None:
        pairs = pairs.items() if isinstance(pairs, dict) else pairs
        stats = [{"statKey": {"key": name}, "data": samples} for name, samples in pairs]
        body = {"values": [{"stat-list": {"stat": stats}}]}
        self.add(
            "resource_replies",
            resource_id=resource_id,
            endpoint="stats",
            body=body,
            **values,
        )

    def view(self, name: str, records: list, **values) -> None:
        for page_no, page in enumerate([records, []]):
            self.add(
                "view_pages",
                view_name=name,
                page_no=page_no,
                body={"data": page},
                **values,
            )

    def export(self, kind: str, text: str | None, **values) -> None:
        self.add("export_files", export_kind=kind, file_text=text, **values)

    def backup_reply(self, kind: str, key: str, body: str | None, **values) -> None:
        values = {"http_status": 201 if kind == "link" else 200} | values
        self.add(
            "backup_replies", request_kind=kind, request_key=key, body=body, **values
        )

    def job(self, job_id: int, status: str | None = "success", **values) -> None:
        defaults = {
            "server_name": "bk1",
            "client_name": "c1",
            "started_at": NOON,
            "reported_at": NOON,
        }
        self.add("backup_log", job_id=job_id, job_status=status, **(defaults | values))


def build_workbook(*sheets: list[list], shared_strings: bool = False) -> bytes:
    """Build an .xlsx file from ``sheets``, numbering the worksheet files in reverse. ``None`` skips a cell."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    strings = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, bool):
            return f'<c r="{address}" t="b"><v>{int(value)}</v></c>'
        if isinstance(value, datetime):
            return f'<c r="{address}" s="1"><v>{(value - datetime(1899, 12, 30)) / timedelta(days=1)}</v></c>'
        if not isinstance(value, str):
            return "" if value is None else f'<c r="{address}"><v>{value!r}</v></c>'
        runs = "".join(
            f"<r><t>{escape(fragment)}</t></r>" for fragment in (value[:1], value[1:])
        )
        if not shared_strings:
            return f'<c r="{address}" t="inlineStr"><is>{runs}</is></c>'
        strings.append(f"<si>{runs}<rPh><t>hint</t></rPh></si>")
        return f'<c r="{address}" t="s"><v>{len(strings) - 1}</v></c>'

    def render_row(row_no: int, values: list) -> str:
        cells = (
            render_cell(f"{chr(ord('A') + col_idx)}{row_no}", value)
            for col_idx, value in enumerate(values)
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts, sheets_xml = {}, ""
    rels_xml = f'<Relationship Id="strings" Type="{rels_ns}/sharedStrings" Target="sharedStrings.xml"/>'
    rels_xml += (
        f'<Relationship Id="styles" Type="{rels_ns}/styles" Target="styles.xml"/>'
    )
    formats = '<numFmt numFmtId="164" formatCode="[Red]0.0"/><numFmt numFmtId="165" formatCode="yyyy-mm-dd hh:mm"/>'
    styles = '<xf numFmtId="164"/><xf numFmtId="165"/>'
    parts["xl/styles.xml"] = (
        f"<styleSheet {main_xmlns}><numFmts>{formats}</numFmts><cellXfs>{styles}</cellXfs></styleSheet>"
    )
    for sheet_idx, rows in enumerate(sheets):
        part_name = f"xl/worksheets/sheet{len(sheets) - sheet_idx}.xml"
        rows_xml = "".join(itertools.starmap(render_row, enumerate(rows, 1)))
        parts[part_name] = (
            f"<worksheet {main_xmlns}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        sheets_xml += f'<sheet name="tab{sheet_idx}" sheetId="{sheet_idx + 1}" r:id="tab{sheet_idx}"/>'
        rels_xml += f'<Relationship Id="tab{sheet_idx}" Type="{rels_ns}/worksheet" Target="/{part_name}"/>'
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/sharedStrings.xml"] = f"<sst {main_xmlns}>{''.join(strings)}</sst>"
    package_xmlns = (
        'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships {package_xmlns}>{rels_xml}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
