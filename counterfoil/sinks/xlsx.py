"""Distributed XLSX writer: splits a DataFrame into workbooks of bounded size, each written by a single task."""

import io
import string
import zipfile
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat,
    datediff,
    format_string,
    lit,
    regexp_replace,
    replace,
    when,
)
from pyspark.sql.types import DataType, DateType, NumericType

from counterfoil.operators.frames import (
    create_local_df,
    repartition_for_compute,
    union_all,
)
from counterfoil.operators.sequences import Order, with_page_number
from counterfoil.sources.xlsx import EPOCH_1900, FIRST_VALID_SERIAL_1900, MAX_SHEET_ROWS
from counterfoil.storage import files
from counterfoil.storage.scratch import materialize

ROWS_PER_WORKBOOK = 50_000

# Namespaces and static workbook parts, as specified by the Office Open XML standard.
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_MAIN_NAMESPACE = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_RELATIONSHIPS_NAMESPACE = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_CONTENT_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"
_STATIC_PARTS = {
    "_rels/.rels": (
        f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NAMESPACE}/officeDocument" Target="xl/workbook.xml"/></Relationships>'
    ),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_MAIN_NAMESPACE}">'
        '<numFmts count="1"><numFmt numFmtId="164" formatCode="yyyy-mm-dd"/></numFmts>'
        '<fonts count="3"><font><sz val="11"/><name val="Calibri"/></font>'
        '<font><b/><sz val="11"/><color rgb="FFFFFFFF"/><name val="Calibri"/></font>'
        '<font><b/><sz val="11"/><color rgb="FFFF0000"/><name val="Calibri"/></font></fonts>'
        '<fills count="3"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill>'
        '<fill><patternFill patternType="solid"><fgColor rgb="FF1F4FBF"/></patternFill></fill></fills>'
        '<borders count="1"><border/></borders><cellStyleXfs count="1"><xf/></cellStyleXfs>'
        '<cellXfs count="4"><xf xfId="0"/><xf xfId="0" fontId="1" fillId="2" applyFont="1" applyFill="1"/>'
        '<xf xfId="0" fontId="2" applyFont="1"/><xf xfId="0" numFmtId="164" applyNumberFormat="1"/></cellXfs>'
        "</styleSheet>"
    ),
}
_PLAIN, _HEADER, _RED, _DATE = range(4)

_FORBIDDEN_IN_XML = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}


def _concat_xml(*fragments: Column | str) -> Column:
    return concat(*(lit(fragment).cast("string") for fragment in fragments))


def _cell_xml(
    column_letter: str,
    row_no: Column,
    value: Column,
    data_type: DataType,
    style: Column,
) -> Column:
    """Serialise a cell to XML. Dates with no valid Excel serial number are written as text."""
    text = regexp_replace(value.cast("string"), _FORBIDDEN_IN_XML, "")
    for character, entity in _ENTITIES.items():
        text = replace(text, lit(character), lit(entity))
    value_xml = _concat_xml(
        style, '" t="inlineStr"><is><t xml:space="preserve">', text, "</t></is></c>"
    )
    if isinstance(data_type, NumericType):
        value_xml = _concat_xml(style, '"><v>', value, "</v></c>")
    elif isinstance(data_type, DateType):
        serial = datediff(value, lit(EPOCH_1900.date()))
        value_xml = when(
            serial >= FIRST_VALID_SERIAL_1900,
            _concat_xml(f'{_DATE}"><v>', serial, "</v></c>"),
        ).otherwise(value_xml)
    return _concat_xml(
        f'<c r="{column_letter}',
        row_no,
        '" s="',
        coalesce(value_xml, _concat_xml(style, '"/>')),
    )


def _header_xml(columns: Sequence[str]) -> str:
    cells = (
        f'<c r="{column_letter}1" s="{_HEADER}" t="inlineStr"><is><t>{escape(name)}</t></is></c>'
        for column_letter, name in zip(string.ascii_uppercase, columns)
    )
    return f'<row r="1">{"".join(cells)}</row>'


def _build_workbook(sheets: Mapping[str, Iterable[str]]) -> bytes:
    """Build an XLSX file from a mapping of sheet titles to row XML."""
    paths = {
        sheet_no: f"worksheets/sheet{sheet_no}.xml"
        for sheet_no in range(1, len(sheets) + 1)
    }
    content_types = (
        f'<Override PartName="/xl/{path}" ContentType="{_CONTENT_TYPE_PREFIX}.worksheet+xml"/>'
        for path in paths.values()
    )
    relationships = (
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="{path}"/>'
        for n, path in paths.items()
    )
    sheet_elements = (
        f'<sheet name={quoteattr(title)} sheetId="{n}" r:id="rId{n}"/>'
        for n, title in zip(paths, sheets)
    )
    parts = {
        "[Content_Types].xml": (
            f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            f'<Override PartName="/xl/workbook.xml" ContentType="{_CONTENT_TYPE_PREFIX}.sheet.main+xml"/>{"".join(content_types)}'
            f'<Override PartName="/xl/styles.xml" ContentType="{_CONTENT_TYPE_PREFIX}.styles+xml"/></Types>'
        ),
        **_STATIC_PARTS,
        "xl/_rels/workbook.xml.rels": (
            f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">{"".join(relationships)}'
            f'<Relationship Id="rId0" Type="{_RELATIONSHIPS_NAMESPACE}/styles" Target="styles.xml"/></Relationships>'
        ),
        "xl/workbook.xml": (
            f'<workbook xmlns="{_MAIN_NAMESPACE}" xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><bookViews><workbookView/></bookViews>'
            f'<sheets>{"".join(sheet_elements)}</sheets></workbook>'
        ),
    }
    for path, rows in zip(paths.values(), sheets.values()):
        parts[f"xl/{path}"] = (
            f'<worksheet xmlns="{_MAIN_NAMESPACE}"><sheetViews><sheetView workbookViewId="0">'
            '<pane ySplit="1" topLeftCell="A2" activePane="bottomLeft" state="frozen"/></sheetView></sheetViews>'
            '<sheetFormatPr defaultColWidth="22" defaultRowHeight="15"/>'
            f"<sheetData>{''.join(rows)}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=3) as archive:
        for path, xml in parts.items():
            archive.writestr(
                path, f'<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\n{xml}'
            )
    return buffer.getvalue()


@dataclass(frozen=True)
class Sheet:
    """A worksheet's title, data, columns and sort order. ``red_columns`` are styled bold red in ``flagged`` rows."""

    title: str
    rows: DataFrame
    columns: Sequence[str]
    order: Order
    flagged: Column | None = None
    red_columns: Collection[str] = ()


def _file_path(prefix: Column, page_no: Column) -> Column:
    return format_string("%spart-%07d.xlsx", prefix, page_no).alias("file_path")


def _paginate_sheet_xml(sheet: Sheet, prefix: Column, sheet_rows: int) -> DataFrame:
    """Return each row's file, row number and XML. The columns break sort ties, so task retries are deterministic."""
    if len(sheet.columns) > len(string.ascii_uppercase) or sheet_rows >= MAX_SHEET_ROWS:
        raise ValueError(
            f"a sheet can't take {sheet_rows} rows of {len(sheet.columns)} columns"
        )
    order = [*sheet.order, *map(asc_nulls_last, sheet.columns)]
    paginated = with_page_number(
        sheet.rows.withColumn("_prefix", prefix), ["_prefix"], order, sheet_rows
    )
    row_no = col("row_no")
    plain_style = lit(_PLAIN)
    red_if_flagged = (
        plain_style
        if sheet.flagged is None
        else when(sheet.flagged, _RED).otherwise(plain_style)
    )
    styles = dict.fromkeys(sheet.red_columns, red_if_flagged)
    cells = [
        _cell_xml(
            column_letter,
            row_no,
            col(name),
            sheet.rows.schema[name].dataType,
            styles.get(name, plain_style),
        )
        for column_letter, name in zip(string.ascii_uppercase, sheet.columns)
    ]
    return paginated.withColumn("row_no", (row_no - 1) % sheet_rows + 2).select(
        _file_path(col("_prefix"), col("page_no")),
        lit(sheet.title).alias("title"),
        row_no,
        _concat_xml('<row r="', row_no, '">', *cells, "</row>").alias("xml"),
    )


def write_workbooks(
    sheets: Sequence[Sheet],
    folder: str,
    subfolder: Column | None = None,
    sheet_rows: int = ROWS_PER_WORKBOOK,
) -> DataFrame:
    """Paginate the sheets into numbered workbooks, up to ``sheet_rows`` rows per sheet, and return the file listing.

    Every workbook contains all sheets with their header rows. At least one workbook is written or, if ``subfolder``
    is given, at least one per distinct value of that column.
    """
    spark = sheets[0].rows.sparkSession
    folder, headers = files.qualify_uri(spark, folder), {
        sheet.title: _header_xml(sheet.columns) for sheet in sheets
    }

    def write_page(page: pa.Table) -> pa.Table:
        file_path = page["file_path"][0].as_py()
        rows = page.sort_by("row_no")
        rows_by_sheet = {
            title: rows.filter(pc.field("title") == title)["xml"].to_pylist()
            for title in headers
        }
        content = _build_workbook(
            {
                title: [header, *rows_by_sheet[title]]
                for title, header in headers.items()
            }
        )
        files.write_file(f"{folder}/{file_path}", content)
        return pa.table(
            {
                "file_path": [file_path],
                "uri": [f"{folder}/{file_path}"],
                "size_bytes": [len(content)],
            }
        )

    prefix = lit("") if subfolder is None else concat(subfolder, lit("/"))
    page_dfs = [_paginate_sheet_xml(sheet, prefix, sheet_rows) for sheet in sheets]
    if subfolder is None:
        page_dfs.append(
            create_local_df(spark, [(1,)], "page_no bigint").select(
                _file_path(prefix, col("page_no"))
            )
        )
    grouped_by_file = repartition_for_compute(union_all(page_dfs), "file_path").groupBy(
        "file_path"
    )
    return materialize(
        grouped_by_file.applyInArrow(
            write_page, "file_path string, uri string, size_bytes bigint"
        )
    )
