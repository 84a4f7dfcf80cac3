"""Style settings for published timetable workbooks and their SpreadsheetML serialization."""

from dataclasses import dataclass
from enum import IntEnum

from termloom.settings import CALENDAR_HEADERS

SPREADSHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"


class CellStyle(IntEnum):
    """Cell formats. Each value is the format's index in the style sheet."""

    PLAIN = 0
    BAND = 1
    HEADER = 2
    HOLIDAY = 3
    LEAVE = 4
    BOOKING = 5
    BOOKED_HOURS = 6


def column_letters(index: int) -> str:
    """Convert a zero-based column index to Excel column letters: A, B, ..., Z, AA and so on."""
    return (column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


@dataclass(frozen=True)
class WorkbookStyle:
    """Workbook formatting: ARGB fill colours, font size in points, column widths in characters and frozen panes."""

    holiday_colour: str = "FFF4B6A8"
    booking_colour: str = "FFA9D8C8"
    leave_colour: str = "FFF6DE8D"
    band_colour: str = "FFF1F0EA"
    header_colour: str = "FF24504A"
    font_size: int = 10
    column_width: int = 20
    statistic_width: int = 5
    frozen_rows: int = 1
    frozen_columns: int = len(CALENDAR_HEADERS)

    def style_sheet(self) -> str:
        """Build the workbook's styles XML, with one format for each ``CellStyle``."""
        fills = {
            CellStyle.BAND: self.band_colour,
            CellStyle.HEADER: self.header_colour,
            CellStyle.HOLIDAY: self.holiday_colour,
            CellStyle.LEAVE: self.leave_colour,
            CellStyle.BOOKING: self.booking_colour,
            CellStyle.BOOKED_HOURS: self.booking_colour,
        }

        def build_cell_format(style: CellStyle) -> str:
            is_header = style == CellStyle.HEADER
            is_booking = style >= CellStyle.BOOKING
            # Fills 0 and 1 are reserved, and number format 2 is the built-in 0.00.
            return (
                f'<xf numFmtId="{2 if style == CellStyle.BOOKED_HOURS else 0}" fontId="{int(is_header)}"'
                f' fillId="{style + 1 if style in fills else 0}" borderId="{int(is_booking)}" xfId="0"'
                ' applyNumberFormat="1" applyFont="1" applyFill="1" applyBorder="1" applyAlignment="1">'
                f'<alignment horizontal="center" vertical="center" wrapText="1" textRotation="{90 * is_header}"/></xf>'
            )

        fonts = "".join(
            f'<font><sz val="{self.font_size}"/><color rgb="{colour}"/><name val="Calibri"/></font>'
            for colour in ("FF000000", "FFFFFFFF")
        )
        fill_xml = "".join(
            f'<fill><patternFill patternType="solid"><fgColor rgb="{colour}"/></patternFill></fill>'
            for colour in fills.values()
        )
        border_xml = "".join(
            f'<{side} style="thin"/>' for side in ("left", "right", "top", "bottom")
        )
        return (
            f'<styleSheet xmlns="{SPREADSHEET_NAMESPACE}"><fonts>{fonts}</fonts><fills>'
            f'<fill><patternFill patternType="none"/></fill><fill><patternFill patternType="gray125"/></fill>{fill_xml}'
            f"</fills><borders><border/><border>{border_xml}</border></borders><cellStyleXfs><xf/></cellStyleXfs>"
            f"<cellXfs>{''.join(map(build_cell_format, CellStyle))}</cellXfs></styleSheet>"
        )

    def sheet_layout(self, n_columns: int, columns_per_resource: int) -> str:
        """Build the XML for a sheet's frozen panes and column widths. Statistic columns are narrow."""

        def get_width(index: int) -> int:
            offset = index - len(CALENDAR_HEADERS)
            return (
                self.statistic_width
                if offset > 0 and offset % columns_per_resource
                else self.column_width
            )

        columns = "".join(
            f'<col min="{index + 1}" max="{index + 1}" width="{get_width(index)}" customWidth="1"/>'
            for index in range(n_columns)
        )
        pane = (
            f'<pane xSplit="{self.frozen_columns}" ySplit="{self.frozen_rows}" activePane="bottomRight"'
            f' topLeftCell="{column_letters(self.frozen_columns)}{self.frozen_rows + 1}" state="frozen"/>'
        )
        return f'<sheetViews><sheetView workbookViewId="0">{pane}</sheetView></sheetViews><cols>{columns}</cols>'


DEFAULT_STYLE = WorkbookStyle()
