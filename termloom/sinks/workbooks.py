"""Write timetable sheets as styled XLSX workbooks, one per school.

The work is split so that even a very large school is processed in parallel. Spark expressions build the XML for
each row, and each sheet, whose size is bounded, is compressed independently. A school's final task only copies the
compressed sheets into the file in order. Their content is shuffled only if they were produced by multiple tasks.
"""

import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    format_string,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    right,
    substring_index,
    transform,
    when,
)

from termloom.functions.arrays import choice_at
from termloom.functions.labels import header_total
from termloom.operators.batches import map_records
from termloom.operators.sheets import PANEL_KEY, MAX_SHEET_COLUMNS, columns_per_resource
from termloom.settings import CALENDAR_HEADERS, CLOSED_MARK, LEAVE_MARK
from termloom.sinks.task_files import create_file, open_file
from termloom.sinks.workbook_style import (
    DEFAULT_STYLE,
    SPREADSHEET_NAMESPACE,
    CellStyle,
    WorkbookStyle,
    column_letters,
)
from termloom.sources.xlsx import Workbook

_PACKAGE_NAMESPACE = "http://schemas.openxmlformats.org/package/2006"
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_CONTENT_TYPE = "application/vnd.openxmlformats-officedocument.spreadsheetml.{}+xml"

# The closed-day marker is the only entry in a workbook's shared string table.
_CLOSED_CELL_XML = 't="s"><v>0</v>'

# Characters that XML cannot represent are escaped as _xHHHH_, as is the leading underscore of text in that form.
_NEEDS_ESCAPE = re.compile(r"[\x00-\x08\x0b-\x1f\ufffe\uffff]|_(?=x[0-9A-Fa-f]{4}_)")
_SAFE_BYTES = bytes(
    byte for byte in [*b"\t\n", *range(0x20, 0x100)] if byte not in b"_\xef"
)
_INVALID_TAB_CHARS = re.compile(r"[^\w ().,+-]")

_FILE_NAME_TEMPLATE = "school-%d.xlsx"


class _Sheet(NamedTuple):
    """A compressed sheet. Once it is saved, ``deflated`` is None and ``sheet_name`` is set."""

    school_id: int
    target: str
    panel_no: int
    crc: int
    size: int
    deflated: bytes | None
    sheet_name: str | None = None


def write_workbooks(
    sheets: DataFrame,
    folder: str,
    style: WorkbookStyle = DEFAULT_STYLE,
    file_names: DataFrame | None = None,
) -> DataFrame:
    """Write the result of ``sheets.build_wide_sheets`` lazily, when the returned sheet listing is evaluated.

    Sheets are named after their target: ``Staff`` for the first panel, then ``Staff 2``, ``Staff 3`` and so on.
    Files are named ``school-ID.xlsx`` unless ``file_names`` provides a (school_id, file_name) mapping.
    """
    n_panels = (
        col("n_panels")
        if "n_panels" in sheets.columns and file_names is None
        else lit(0)
    )
    layout_cols = (
        n_panels.alias("n_panels"),
        F.size("cells").alias("n_columns"),
        columns_per_resource().alias("step"),
    )
    compressed_df = map_records(
        sheets.select(*PANEL_KEY, *layout_cols, _row_xml().cast("binary").alias("xml")),
        partial(_save_complete_workbooks, folder, style),
        "school_id bigint, target string, panel_no int, crc bigint, size bigint, deflated binary, sheet_name string",
        batch_rows=16,
    )
    if file_names is None:
        with_file_name_df = compressed_df.withColumn(
            "file_name", format_string(_FILE_NAME_TEMPLATE, "school_id")
        )
    else:
        with_file_name_df = compressed_df.join(file_names, "school_id")
    return map_records(
        with_file_name_df.repartition("school_id").sortWithinPartitions(*PANEL_KEY),
        partial(_save_remaining_workbooks, folder, style),
        "school_id bigint, file_name string, sheet_name string",
    )


def read_workbooks(saved_sheets: DataFrame, folder: str) -> DataFrame:
    """Read the sheets listed by ``write_workbooks`` and return each row's width, cell counts and ``numbers``.

    Tasks only extract the raw row XML. It is parsed with Spark string functions, since an XML parser would be several
    times slower. This is safe because this module wrote the markup, and escaped text cannot be mistaken for a tag.
    """

    def extract_rows(sheets: Iterator[Any]) -> Iterator[tuple]:
        for sheet in sheets:
            with open_file(f"{folder}/{sheet.file_name}") as file, Workbook(
                file
            ).open_sheet(sheet.sheet_name) as xml:
                remainder = b""
                while chunk := xml.read(1 << 20):
                    *rows, remainder = (remainder + chunk).split(b"</row>")
                    yield from (
                        (sheet.file_name, sheet.sheet_name, row) for row in rows
                    )

    def count_occurrences(markup: str) -> Column:
        return (
            (octet_length("xml") - octet_length(replace("xml", lit(markup))))
            / len(markup)
        ).cast("int")

    last_letters = lpad(
        regexp_extract(substring_index("xml", '<c r="', -1), "^[A-Z]+", 0), 3, "@"
    )
    n_columns = sum(
        (F.ascii(right(last_letters, lit(power + 1))) - ord("@")) * 26**power
        for power in range(3)
    )
    return map_records(
        saved_sheets,
        extract_rows,
        "file_name string, sheet_name string, xml string",
        batch_rows=200,
    ).select(
        "file_name",
        "sheet_name",
        regexp_extract("xml", '<row r="([0-9]+)"', 1).cast("int").alias("row_no"),
        n_columns.alias("n_columns"),
        count_occurrences("</c>").alias("n_filled"),
        count_occurrences(_CLOSED_CELL_XML).alias("n_closed"),
        regexp_extract_all("xml", lit(' s="[0-9]+"><v>([^<]+)')).alias("numbers"),
    )


def _row_xml() -> Column:
    row_no = col("row_no")
    is_header = row_no == 1
    is_banded = row_no % 2 == 0

    def build_cell_xml(text: Column, index: Column) -> Column:
        is_calendar = index < len(CALENDAR_HEADERS)
        # Within a resource's columns, offset 0 is the label, 1 the hours and 2 the students.
        offset = (index - len(CALENDAR_HEADERS)) % columns_per_resource()
        escaped = text
        for character, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
            escaped = replace(escaped, lit(character), lit(entity))

        def string_xml(style: CellStyle) -> Column:
            prefix = f'" s="{style:d}" t="inlineStr"><is><t xml:space="preserve">'
            return concat(lit(prefix), escaped, lit("</t></is></c>"))

        def number_xml(style: CellStyle, value: Column = text) -> Column:
            return concat(lit(f'" s="{style:d}"><v>'), value, lit("</v></c>"))

        def calendar_xml(style: CellStyle) -> Column:
            return when(
                index == CALENDAR_HEADERS.index("Week"), number_xml(style)
            ).otherwise(string_xml(style))

        cell_suffix = (
            when(
                is_header & (is_calendar | (offset == 0)), string_xml(CellStyle.HEADER)
            )
            .when(is_header, number_xml(CellStyle.HEADER, header_total(text)))
            .when(
                is_calendar,
                when(is_banded, calendar_xml(CellStyle.BAND)).otherwise(
                    calendar_xml(CellStyle.PLAIN)
                ),
            )
            .when(
                text == CLOSED_MARK,
                f'" s="{CellStyle.HOLIDAY:d}" {_CLOSED_CELL_XML}</c>',
            )
            .when(text == LEAVE_MARK, string_xml(CellStyle.LEAVE))
            .when(offset == 0, string_xml(CellStyle.BOOKING))
            .when(offset == 1, number_xml(CellStyle.BOOKED_HOURS))
            .otherwise(number_xml(CellStyle.BOOKING))
        )
        letters = choice_at(map(column_letters, range(MAX_SHEET_COLUMNS)), index)
        return when(
            text.isNotNull(), concat(lit('<c r="'), letters, row_no, cell_suffix)
        )

    # Empty cells are omitted; they inherit their banding from the row style.
    row_attributes = when(
        is_banded, f'" s="{CellStyle.BAND:d}" customFormat="1">'
    ).otherwise('">')
    cells = array_join(transform("cells", build_cell_xml), "")
    return concat(lit('<row r="'), row_no, row_attributes, cells, lit("</row>"))


def _escape_xml(xml: bytes) -> bytes:
    """Apply ``_xHHHH_`` escaping. Very few rows need it, so a cheap byte scan runs before the regex."""
    if not xml.translate(None, _SAFE_BYTES):
        return xml
    return _NEEDS_ESCAPE.sub(
        lambda match: f"_x{ord(match[0]):04X}_", xml.decode()
    ).encode()


def _compress_sheets(style: WorkbookStyle, rows: Iterator[Any]) -> Iterator[_Sheet]:
    for (*panel_key, _, n_columns, stride), group in groupby(
        rows, lambda row: row[:-1]
    ):
        prefix = f'<worksheet xmlns="{SPREADSHEET_NAMESPACE}">{style.sheet_layout(n_columns, stride)}<sheetData>'
        compressor = zlib.compressobj(level=2, wbits=-zlib.MAX_WBITS)
        crc = 0
        size = 0
        deflated = bytearray()
        for chunk in chain(
            [prefix.encode()],
            (_escape_xml(row.xml) for row in group),
            [b"</sheetData></worksheet>"],
        ):
            crc = zlib.crc32(chunk, crc)
            size = size + len(chunk)
            deflated += compressor.compress(chunk)
        yield _Sheet(*panel_key, crc, size, bytes(deflated + compressor.flush()))


def _tab_name(target: str, panel_no: int, existing_names: list[str]) -> str:
    """Build a tab name from an arbitrary heading. It must be short, sanitized and case-insensitively unique."""
    stem = _INVALID_TAB_CHARS.sub("_", target)[:24]
    used_names = {name.lower() for name in existing_names}
    candidates = (
        stem if number == 1 else f"{stem} {number}" for number in count(panel_no)
    )
    return next(name for name in candidates if name.lower() not in used_names)


def _save_complete_workbooks(
    folder: str, style: WorkbookStyle, rows: Iterator[Any]
) -> Iterator[_Sheet]:
    """Compress a partition's sheets and write the workbook of each school whose panels are all in the partition."""
    for (school_id, n_panels), school_rows in groupby(
        rows, lambda row: (row.school_id, row.n_panels)
    ):
        sheets = sorted(_compress_sheets(style, school_rows))
        if len(sheets) == n_panels:
            sheet_names = _save_workbook(
                f"{folder}/{_FILE_NAME_TEMPLATE % school_id}", style, sheets
            )
            sheets = [
                sheet._replace(deflated=None, sheet_name=name)
                for sheet, name in zip(sheets, sheet_names)
            ]
        yield from sheets


def _save_remaining_workbooks(
    folder: str, style: WorkbookStyle, sheets: Iterator[Any]
) -> Iterator[tuple]:
    """Write any unsaved workbooks and yield (school_id, file_name, sheet_name) for every sheet."""
    files = groupby(
        sheets, lambda sheet: (sheet.school_id, sheet.file_name, sheet.deflated is None)
    )
    for (school_id, file_name, is_saved), file_sheets in files:
        if is_saved:
            sheet_names = [sheet.sheet_name for sheet in file_sheets]
        else:
            sheet_names = _save_workbook(f"{folder}/{file_name}", style, file_sheets)
        yield from ((school_id, file_name, name) for name in sheet_names)


def _save_workbook(uri: str, style: WorkbookStyle, sheets: Iterable[Any]) -> list[str]:
    entries, sheet_names = [], []
    with create_file(uri) as file:
        # ZipFile does not accept pre-compressed data, so write those entries directly first and then
        # register them with the archive for its central directory.
        for number, sheet in enumerate(sheets, start=1):
            entry = zipfile.ZipInfo(f"xl/worksheets/sheet{number}.xml")
            entry.compress_type, entry.header_offset = zipfile.ZIP_DEFLATED, file.tell()
            entry.CRC, entry.file_size, entry.compress_size = (
                sheet.crc,
                sheet.size,
                len(sheet.deflated),
            )
            file.write(entry.FileHeader() + sheet.deflated)
            entries.append(entry)
            sheet_names.append(_tab_name(sheet.target, sheet.panel_no, sheet_names))
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.filelist += entries
            for part, xml in _build_package_parts(sheet_names, style).items():
                archive.writestr(part, xml)
    return sheet_names


def _build_package_parts(
    sheet_names: list[str], style: WorkbookStyle
) -> dict[str, str]:
    """Build the XML for every XLSX package part except the worksheets, keyed by archive path."""

    def build_relationships(links: Iterable[tuple[str, str]]) -> str:
        elements = "".join(
            f'<Relationship Id="rId{number}" Type="{_RELATIONSHIPS_NAMESPACE}/{part_type}" Target="{part}"/>'
            for number, (part, part_type) in enumerate(links, start=1)
        )
        return f'<Relationships xmlns="{_PACKAGE_NAMESPACE}/relationships">{elements}</Relationships>'

    numbered_sheets = list(enumerate(sheet_names, start=1))
    part_types = {
        f"worksheets/sheet{number}.xml": "worksheet" for number, _ in numbered_sheets
    }
    part_types |= {"styles.xml": "styles", "sharedStrings.xml": "sharedStrings"}
    overrides = "".join(
        f'<Override PartName="/xl/{part}" ContentType="{_CONTENT_TYPE.format(part_type)}"/>'
        for part, part_type in (part_types | {"workbook.xml": "sheet.main"}).items()
    )
    tabs = "".join(
        f'<sheet name="{name}" sheetId="{number}" r:id="rId{number}"/>'
        for number, name in numbered_sheets
    )
    return {
        "[Content_Types].xml": f'<Types xmlns="{_PACKAGE_NAMESPACE}/content-types"><Default Extension="rels"'
        f' ContentType="application/vnd.openxmlformats-package.relationships+xml"/>{overrides}</Types>',
        "_rels/.rels": build_relationships([("xl/workbook.xml", "officeDocument")]),
        "xl/_rels/workbook.xml.rels": build_relationships(part_types.items()),
        "xl/workbook.xml": f'<workbook xmlns="{SPREADSHEET_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}">'
        f"<bookViews><workbookView/></bookViews><sheets>{tabs}</sheets></workbook>",
        "xl/styles.xml": style.style_sheet(),
        "xl/sharedStrings.xml": f'<sst xmlns="{SPREADSHEET_NAMESPACE}"><si><t>{CLOSED_MARK}</t></si></sst>',
    }
