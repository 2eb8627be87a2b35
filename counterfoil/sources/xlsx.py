"""Parse XLSX workbooks on executors, since Spark has no built-in reader for them.

The format limits a sheet to 1,048,576 rows, so the work per workbook is bounded.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timedelta
from functools import partial
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql import DataFrame

from counterfoil.operators.frames import flat_map_rows
from counterfoil.sources.exports import deal_out
from counterfoil.storage import files

MAX_SHEET_ROWS = 1_048_576

# Epochs of the two XLSX date systems, and the IDs of the built-in date and time number formats.
EPOCH_1900 = datetime(1899, 12, 30)
EPOCH_1904 = datetime(1904, 1, 1)
_BUILT_IN_DATE_FORMATS = {*range(14, 23), *range(45, 48)}

# The 1900 date system includes the nonexistent 29 February 1900, so earlier serial numbers are off by one day.
FIRST_VALID_SERIAL_1900 = 61

_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


def _column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


class _Workbook:
    """A minimal XLSX parser that reads cell values as strings."""

    def __init__(self, content: bytes):
        self.archive = zipfile.ZipFile(io.BytesIO(content))
        if {part.compress_type for part in self.archive.infolist()} - {
            zipfile.ZIP_STORED,
            zipfile.ZIP_DEFLATED,
        }:
            raise ValueError(
                "a part is compressed in a way that the format doesn't allow"
            )
        workbook_xml = self._part("xl/workbook.xml")
        self.namespace = workbook_xml.tag.removesuffix("workbook")
        part_paths = {}
        for relationship in self._part("xl/_rels/workbook.xml.rels"):
            path = posixpath.normpath(
                posixpath.join("/xl", relationship.attrib["Target"])
            ).lstrip("/")
            part_paths[relationship.attrib["Id"]] = part_paths[
                relationship.attrib["Type"].rpartition("/")[2]
            ] = path

        active_tabs = [
            int(view.get("activeTab", 0))
            for view in workbook_xml.findall("{*}bookViews/{*}workbookView")
        ] or [0]
        sheet_attrs = [
            {name.rpartition("}")[2]: value for name, value in sheet.items()}
            for sheet in workbook_xml.findall("{*}sheets/{*}sheet")
        ]
        self.sheets = [
            (attrs.get("name"), part_paths.get(attrs.get("id")))
            for attrs in sheet_attrs
        ]
        self.active = active_tabs[0]
        self.is_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook_xml.findall("{*}workbookPr")
        )
        self.strings = list(
            map(self._joined_text, self._each("si", part_paths.get("sharedStrings")))
        )
        self.date_styles, self.red_styles = self._special_styles(
            self._part(part_paths.get("styles"))
        )

    def _part(self, path: str | None) -> Element:
        return (
            Element("absent")
            if path is None
            else ElementTree.fromstring(self.archive.read(path))
        )

    def _each(self, tag_name: str, path: str | None) -> Iterator[Element]:
        """Stream the elements with the given tag from an XML part that may be too large to load as a tree."""
        qualified_tag = self.namespace + tag_name
        for _, element in (
            ElementTree.iterparse(self.archive.open(path)) if path else ()
        ):
            if element.tag == qualified_tag:
                yield element
                element.clear()

    @staticmethod
    def _special_styles(styles: Element) -> tuple[set[int], set[int]]:
        """Return the IDs of the date-formatted cell styles and of the bold red cell styles."""
        is_date_format = dict.fromkeys(_BUILT_IN_DATE_FORMATS, True)
        for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
            format_code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", format_code, re.IGNORECASE)
            )
        red_font_ids = {
            font_id
            for font_id, font in enumerate(styles.findall("{*}fonts/{*}font"))
            if font.findall("{*}b")
            and any(
                c.get("rgb", "").endswith("FF0000") for c in font.findall("{*}color")
            )
        }
        cell_styles = list(enumerate(styles.findall("{*}cellXfs/{*}xf")))
        return (
            {
                style_id
                for style_id, style in cell_styles
                if is_date_format.get(int(style.get("numFmtId", 0)))
            },
            {
                style_id
                for style_id, style in cell_styles
                if int(style.get("fontId", 0)) in red_font_ids
            },
        )

    def _date_text(self, serial: float) -> str:
        if not self.is_1904 and 0 < serial < FIRST_VALID_SERIAL_1900 - 1:
            serial += 1
        try:
            return str(
                (EPOCH_1904 if self.is_1904 else EPOCH_1900)
                + timedelta(seconds=round(serial * 86_400))
            )
        except OverflowError:
            return "#VALUE!"

    def _joined_text(self, element: Element) -> str:
        """Concatenate an element's plain or rich text runs, excluding phonetic hints."""
        runs = [element, *element.findall(f"{self.namespace}r")]
        return "".join([run.findtext(f"{self.namespace}t", "") for run in runs])

    def _text(self, cell: Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(f"{self.namespace}v")
        if cell_type == "inlineStr":
            return next(
                map(self._joined_text, cell.findall(f"{self.namespace}is")), None
            )
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value == "1")
        if cell_type == "d":
            return raw_value[:19].replace("T", " ")
        if cell_type != "n":
            return raw_value
        if int(cell.get("s", 0)) in self.date_styles:
            return self._date_text(float(raw_value))
        return (
            str(int(raw_value))
            if raw_value.lstrip("+-").isdigit()
            else repr(float(raw_value))
        )

    def rows(
        self, sheet_index: int, width: int
    ) -> Iterator[tuple[int, list[str | None], list[int]]]:
        """Yield the row number, first ``width`` values and bold red column numbers of each row that has a cell."""
        (title, path), row_no = self.sheets[sheet_index], 0
        if path is None:
            raise ValueError(f"sheet {title!r} is missing")
        for row in self._each("row", path):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            values = [None] * width
            red_columns = []
            if not 1 <= row_no <= MAX_SHEET_ROWS:
                raise ValueError(f"row {row_no} lies outside the sheet")
            for cell in row.findall(f"{self.namespace}c"):
                column_no = (
                    _column_number(cell.get("r", "").rstrip("0123456789"))
                    or column_no + 1
                )
                if column_no <= width:
                    values[column_no - 1] = self._text(cell)
                if int(cell.get("s", 0)) in self.red_styles:
                    red_columns.append(column_no)
            if column_no:
                yield row_no, values, red_columns


def _parse_workbook_rows(file_path: str, uri: str, width: int) -> Iterator[tuple]:
    content = files.read_file(uri)
    try:
        workbook = _Workbook(content)
        rows = {
            row_no: (values, red_columns)
            for row_no, values, red_columns in workbook.rows(workbook.active, width)
        }
    except _CORRUPT_WORKBOOK_ERRORS as error:
        yield file_path, None, None, None, None, f"{type(error).__name__}: {error}"
        return
    last_row = max(rows, default=0)
    for row_no in range(1, last_row + 1):
        yield file_path, row_no, last_row, *rows.get(row_no, ([], [])), None


def read_sheet_rows(files_df: DataFrame, width: int) -> DataFrame:
    """Read each listed workbook's active sheet from row 1 through ``last_row``, the last row that has a cell.

    ``cells`` holds the first ``width`` columns as strings, using cached results for formulas. A corrupt
    workbook produces a single row with the reason in ``error``. A file that can't be fetched is
    not treated as corrupt: it fails the task so that Spark retries it.
    """
    schema = "file_path string, row_no bigint, last_row bigint, cells array<string>, red_columns array<int>, error string"
    return flat_map_rows(
        deal_out(files_df).select("file_path", "uri"),
        partial(_parse_workbook_rows, width=width),
        schema,
    )


def read_all_sheets(files_df: DataFrame, width: int) -> DataFrame:
    """Read the rows that have a cell from every sheet of the listed workbooks. A corrupt workbook fails the job."""

    def parse_sheets(file_path: str, uri: str) -> Iterator[tuple]:
        workbook = _Workbook(files.read_file(uri))
        for sheet_index, (title, _) in enumerate(workbook.sheets):
            yield from (
                (file_path, sheet_index + 1, title, *row)
                for row in workbook.rows(sheet_index, width)
            )

    schema = "file_path string, sheet_no int, title string, row_no bigint, cells array<string>, red_columns array<int>"
    return flat_map_rows(
        deal_out(files_df).select("file_path", "uri"), parse_sheets, schema
    )
