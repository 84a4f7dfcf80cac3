"""Reader for raw XLSX cell values. This runs on executors; the values are interpreted downstream in Spark."""

import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO
from xml.etree import ElementTree

# Exceptions that reading a corrupt, encrypted or non-XLSX file can raise.
UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

CellValue = str | float

# Maximum number of rows in a worksheet.
MAX_ROWS = 1_048_576

_CHUNK_BYTES = 16_384
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")


class Workbook:
    """An open XLSX file. ``sheet_names`` are in tab order, which may differ from the order of the sheet files."""

    def __init__(self, source: BinaryIO):
        self._archive = zipfile.ZipFile(source)
        workbook_part = dict(self._links_of("").values())["officeDocument"]
        workbook = self._parse(workbook_part)
        relationships = self._links_of(workbook_part)
        strings_part = dict(relationships.values()).get("sharedStrings")

        self._namespace = workbook.tag.removesuffix("workbook")
        self._strings = (
            list(map(self._text_of, self._children(strings_part, "*")))
            if strings_part
            else []
        )
        self._column_indexes: dict[str, int] = {}
        self._sheet_parts = {
            sheet.attrib["name"]: relationships[relationship_id][1]
            for sheet in workbook.iterfind("{*}sheets/{*}sheet")
            for attribute, relationship_id in sheet.items()
            if attribute.endswith("}id")
        }
        self.sheet_names = list(self._sheet_parts)
        self.is_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )

    def rows(self, sheet_name: str) -> Iterator[tuple[int, dict[int, CellValue]]]:
        """Yield each non-empty row's number and its values, keyed by zero-based column index."""
        row_no, seen_rows = 0, bytearray(MAX_ROWS + 1)
        for row in self._children(
            self._sheet_parts[sheet_name], f"*/{self._namespace}sheetData"
        ):
            row_no = int(row.get("r", row_no + 1))
            if not 1 <= row_no <= MAX_ROWS or seen_rows[row_no]:
                raise ValueError(f"no such row, or one that is there twice: {row_no}")
            seen_rows[row_no] = True
            if values := self._values_of(row):
                yield row_no, values

    def open_sheet(self, sheet_name: str) -> BinaryIO:
        """Open a sheet's XML as a binary stream."""
        return self._archive.open(self._sheet_parts[sheet_name])

    def _children(self, part: str, parent_path: str) -> Iterator[ElementTree.Element]:
        """Parse a part incrementally, yielding completed children of ``parent_path`` and pruning them from the tree."""
        builder = ElementTree.TreeBuilder()
        root = builder.start("holder", {})
        parser = ElementTree.XMLParser(target=builder)
        with self._archive.open(part) as source:
            while chunk := source.read(_CHUNK_BYTES):
                parser.feed(chunk)
                for parent in root.findall(parent_path):
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from root.findall(f"{parent_path}/*")

    def _values_of(self, row: ElementTree.Element) -> dict[int, CellValue]:
        values: dict[int, CellValue] = {}
        index = -1
        value_tag = f"{self._namespace}v"
        inline_tag = f"{self._namespace}is"
        for cell in row:
            address = cell.get("r")
            cell_type = cell.get("t", "n")
            raw_value = cell.findtext(value_tag)
            index = (
                self._column_index(address.rstrip("0123456789"))
                if address
                else index + 1
            )
            if not raw_value:
                if (inline := cell.find(inline_tag)) is not None:
                    values[index] = self._text_of(inline)
            elif cell_type == "s":
                values[index] = self._strings[int(raw_value)]
            elif cell_type == "n":
                values[index] = float(raw_value)
            elif cell_type == "b":
                values[index] = "TRUE" if raw_value == "1" else "FALSE"
            else:
                values[index] = raw_value
        return values

    def _column_index(self, letters: str) -> int:
        if letters not in self._column_indexes:
            if not re.fullmatch("[A-Z]{1,3}", letters):
                raise ValueError(f"no such column: {letters!r}")
            digits = enumerate(reversed(letters))
            self._column_indexes[letters] = (
                sum((ord(letter) - 64) * 26**power for power, letter in digits) - 1
            )
        return self._column_indexes[letters]

    def _text_of(self, item: ElementTree.Element) -> str:
        """Extract a plain or rich text string, excluding phonetic guides, which also use ``t`` elements."""
        text_tag = f"{self._namespace}t"
        run_tag = f"{self._namespace}r"
        text = item.findtext(text_tag, "") + "".join(
            [run.findtext(text_tag, "") for run in item.findall(run_tag)]
        )
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _links_of(self, part: str) -> dict[str, tuple[str, str]]:
        """Map each of a part's relationship IDs to (relationship type, target part)."""
        folder, name = posixpath.split(part)
        return {
            relationship.attrib["Id"]: (
                posixpath.basename(relationship.attrib["Type"]),
                posixpath.normpath(
                    posixpath.join("/", folder, relationship.attrib["Target"])
                ).lstrip("/"),
            )
            for relationship in self._parse(
                posixpath.join(folder, "_rels", f"{name}.rels")
            )
        }
