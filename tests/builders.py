"""Builders for small test input rows and files. All names and contents are synthetic."""

import io
import zipfile
import zlib
from collections.abc import Sequence
from datetime import date, datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from termloom.settings import HEADING_COLUMNS, LABEL_FORMATS
from termloom.sources.tables import SCHEMAS

HEADINGS = list(HEADING_COLUMNS)
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def write_tables(folder: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)


def booking(
    day: str = "2023-09-04",
    start: str | None = "09:00",
    end: str | None = "10:00",
    **values,
) -> dict:
    defaults = {
        "subject": "Art",
        "task": "Lab",
        "module_code": "M1",
        "gp": "A",
        "venue": "R1",
        "staff": "T1",
    }
    return (
        defaults
        | {
            "class_date": datetime.fromisoformat(day),
            "start_time": start,
            "end_time": end,
        }
        | values
    )


def make_export_rows(
    *bookings: dict, export_id: int = 1, school_id: int = 1
) -> list[dict]:
    """Return the bookings as rows of a single export, numbered from 2 and followed by a trailer row."""
    numbered_rows = enumerate([*bookings, {"subject": "Total"}], start=2)
    return [
        row | {"export_id": export_id, "row_no": row_no, "school_id": school_id}
        for row_no, row in numbered_rows
    ]


def make_export(
    export_id: int = 1, school_id: int = 1, received: str = "2023-09-01", **values
) -> dict:
    defaults = {"list_name": "main", "file_name": "list.xlsx", "headings": HEADINGS}
    ids = {"export_id": export_id, "school_id": school_id}
    return defaults | ids | {"received_at": datetime.fromisoformat(received)} | values


def make_school(school_id: int = 1, **values) -> dict:
    defaults = {
        "doc_id": 1,
        "start_year": 2023,
        "start_month": 9,
        "cutoff_date": date(2024, 2, 1),
        "weekends": ["Sun"],
        "pdf_pages": [2, 3],
        "targets": [
            {"heading": heading, "label_format": label_format}
            for heading, label_format in LABEL_FORMATS.items()
        ],
        "student_column": "Students",
    }
    return defaults | {"school_id": school_id} | values


def pages(*texts: str | None, doc_id: int = 1, first: int = 2) -> list[dict]:
    return [
        {"doc_id": doc_id, "page_no": page_no, "page_text": text}
        for page_no, text in enumerate(texts, first)
    ]


def make_upload(workbook_id: int, file_bytes: bytes | None, school_id: int = 1) -> dict:
    metadata = {
        "file_name": f"list-{workbook_id}.xlsx",
        "received_at": datetime(2023, 9, 1),
    }
    return {
        "workbook_id": workbook_id,
        "school_id": school_id,
        "file_bytes": file_bytes,
    } | metadata


def make_sheet_row(**values) -> list:
    """Build a workbook row in ``HEADINGS`` order. Defaults to 09:00-10:30 on Monday 4 September 2023."""
    defaults = dict(
        zip(
            HEADINGS,
            ["Art", 0.375, 0.4375, "Lab", 45173, "Mon", "M1", "A", "R1", "T1", 20],
        )
    )
    return list((defaults | values).values())


def make_xlsx(
    rows: Sequence[Sequence], use_shared_strings: bool = True, is_1904: bool = False
) -> bytes:
    """Build a workbook whose first tab is stored in sheet2.xml. Bytes values are written as raw XML after the cell address."""
    shared_strings: list[str] = []

    def build_cell_xml(address: str, value) -> str:
        if value is None:
            return ""
        if isinstance(value, bytes):
            return f'<c r="{address}"{value.decode()}'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value!r}</v></c>'
        if not use_shared_strings:
            return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><rPr><b/></rPr><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def build_relationships_xml(*targets: tuple[str, str]) -> str:
        items = (
            f'<Relationship Id="{part}" Type="{RELATIONSHIPS_NS}/{kind}" Target="{part}"/>'
            for kind, part in targets
        )
        return f"<Relationships>{''.join(items)}</Relationships>"

    sheet_data = "".join(
        f'<row r="{row_no}">{"".join(build_cell_xml(f"{chr(65 + n)}{row_no}", value) for n, value in enumerate(row))}</row>'
        for row_no, row in enumerate(rows, start=1)
    )
    sheets_xml = '<sheet name="List" sheetId="2" r:id="/xl/sheet2.xml"/><sheet name="Notes" sheetId="1" r:id="sheet1.xml"/>'
    return make_zip(
        {
            "_rels/.rels": build_relationships_xml(
                ("officeDocument", "xl/workbook.xml")
            ),
            "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}">'
            f'<workbookPr date1904="{int(is_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
            "xl/_rels/workbook.xml.rels": build_relationships_xml(
                ("worksheet", "sheet1.xml"),
                ("worksheet", "/xl/sheet2.xml"),
                ("sharedStrings", "strings.xml"),
            ),
            "xl/sheet1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData/></worksheet>',
            "xl/sheet2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{sheet_data}</sheetData></worksheet>',
            "xl/strings.xml": f'<sst xmlns="{SPREADSHEET_NS}">{"".join(shared_strings)}</sst>',
        }
    )


def make_zip(parts: dict[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in parts.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_pdf_text_stream(text: str) -> bytes:
    """Build a PDF content stream that renders the text line by line from the top of the page."""
    lines = (
        b"<%s> Tj T*" % line.encode("cp1252").hex().encode()
        for line in text.splitlines()
    )
    return b"BT /F1 11 Tf 14 TL 56 790 Td " + b"\n".join(lines) + b" ET"


def make_pdf(*contents: bytes, compress: bool = False, trailer: bytes = b"") -> bytes:
    """Build a PDF from page content streams, stored in reverse order under a two-level page tree."""
    page_refs = [b"%d 0 R" % (10 + 2 * index) for index in range(len(contents))]
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [3 0 R %s] >>" % b" ".join(page_refs[1:]),
        3: b"<< /Type /Pages /Kids [%s] >>" % page_refs[0],
    }
    for index, content in reversed(list(enumerate(contents))):
        data, encoding = (
            (zlib.compress(content), b"/Filter /FlateDecode")
            if compress
            else (content, b"")
        )
        objects[10 + 2 * index] = b"<< /Type /Page /Contents %d 0 R >>" % (
            11 + 2 * index
        )
        objects[11 + 2 * index] = b"<< /Length %d %s >>\nstream\n%s\nendstream" % (
            len(data),
            encoding,
            data,
        )
    body = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return (
        b"%PDF-1.4\n" + body + b"trailer\n<< /Root 1 0 R " + trailer + b" >>\n%%EOF\n"
    )
