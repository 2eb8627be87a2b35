"""Reading and writing workbooks. The files, damaged ones included, are made up for the tests."""

import zipfile
from collections import Counter
from datetime import date
from xml.etree import ElementTree

from pyspark.sql.functions import col, lit

from counterfoil.operators.frames import create_local_df
from counterfoil.plans.loading import QUARANTINED_WORKBOOKS, load_ledger_folder
from counterfoil.sinks.xlsx import Sheet, write_workbooks
from counterfoil.sources.ledger_xlsx import read_ledger_xlsx
from counterfoil.sources.xlsx import read_sheet_rows
from tests.support import exports
from tests.support.exports import build_sheet_row, workbook, write_folder
from tests.support.runs import parametrize_job_runs
from tests.support.spark import to_multiset, collect_tuples

SHARED_STRINGS = [
    "<t> O'Neil </t>",
    "<r><t>AB</t></r><r><rPr><b/></rPr><t>/7</t></r><rPh><t>hint</t></rPh>",
]
CELL_TEXTS = {
    ('t="s"', "<v>0</v>"): "O'Neil",
    ('t="s"', "<v>1</v>"): "AB/7",
    ('t="inlineStr"', "<is><r><t>a</t></r><r><t>&amp;b</t></r></is>"): "a&b",
    ('t="str"', '<f>"x"</f><v>x</v>'): "x",
    ('t="e"', "<v>#N/A</v>"): "#N/A",
    ('t="b"', "<v>1</v>"): "True",
    ("", "<v>12345678901234567890</v>"): "12345678901234567890",
    ("", "<f>1+1</f><v>39019.059999999998</v>"): "39019.06",
    (f's="{exports.DEBIT_STYLE}"', "<v>45017</v>"): "45017",
    (f's="{exports.DATE_STYLE}"', "<v>45017</v>"): "2023-04-01 00:00:00",
    (f's="{exports.CUSTOM_DATE_STYLE}"', "<v>45017.75</v>"): "2023-04-01 18:00:00",
    (f's="{exports.DATE_STYLE}"', "<v>1</v>"): "1900-01-01 00:00:00",
    (f's="{exports.DATE_STYLE}"', "<v>1e20</v>"): "#VALUE!",
    (f's="{exports.DATE_STYLE}"', ""): "None",
}


def test_all_cell_types_are_read_as_strings(spark, tmp_path):
    sheet_xml = "".join(
        build_sheet_row(row_no, [cell]) for row_no, cell in enumerate(CELL_TEXTS, 1)
    )
    folder = write_folder(
        tmp_path, {"cells.xlsx": workbook(sheet_xml, strings=SHARED_STRINGS)}
    )
    ledger_df = read_ledger_xlsx(spark, folder, first_row=1, footer_rows=0).orderBy(
        "row_no"
    )
    assert [text for (text,) in collect_tuples(ledger_df.select("date"))] == list(
        CELL_TEXTS.values()
    )


def test_loads_active_sheet_rows_between_header_and_footer(tmp_path, warehouse):
    date_cell = (f's="{exports.DATE_STYLE}"', "<v>43555</v>")
    empty_styled_cell = (f's="{exports.DEBIT_STYLE}"', "")
    two_rows = build_sheet_row(8, ["first"]) + build_sheet_row(9, ["last"])
    wide_row = build_sheet_row(9, ["total", *[None] * 5, 5, "extra"])
    files = {
        "second sheet.xlsx": workbook(
            two_rows,
            build_sheet_row(8, [date_cell]) + build_sheet_row(9, [1]),
            active=1,
            date1904=True,
        ),
        "gaps.xlsx": workbook(
            wide_row + build_sheet_row(10, [empty_styled_cell]) + '<row r="11"/>'
        ),
        "unnumbered.xlsx": workbook(
            "<row/>" * 7 + "<row><c><v>1</v></c></row><row><c/></row>"
        ),
        "broken xml.xlsx": workbook(two_rows + "<row>"),
        "cut.xlsx": workbook(two_rows)[:-40],
        "empty.xlsx": b"",
        "garbled.xlsx": workbook(two_rows).replace(
            b"\x14\x00\x00\x00\x08\x00", b"\x14\x00\x00\x00\x0c\x00"
        ),
    }
    ledger_df = load_ledger_folder(write_folder(tmp_path / "in", files), warehouse)
    assert sorted(
        collect_tuples(ledger_df.select("file_path", "row_no", "date", "gross_total"))
    ) == [
        ("gaps.xlsx", 8, "None", "None"),
        ("gaps.xlsx", 9, "total", "5"),
        ("second sheet.xlsx", 8, "2023-04-01 00:00:00", "None"),
        ("unnumbered.xlsx", 8, "1", "None"),
    ]
    quarantined = collect_tuples(warehouse.table(QUARANTINED_WORKBOOKS).read())
    assert sorted(name for name, _ in quarantined) == [
        "broken xml.xlsx",
        "cut.xlsx",
        "empty.xlsx",
        "garbled.xlsx",
    ]


def test_written_workbooks_are_paginated_in_order_and_round_trip(spark, tmp_path):
    rows = [
        (3, " <a&b>\r\x00\x0b ", date(2024, 2, 29), True),
        (1, "=1+1", date(1500, 1, 1), False),
        (2, None, None, True),
    ]
    df = create_local_df(spark, rows, "n int, text string, day date, doubtful boolean")
    sheet = Sheet("A & B", df, ["n", "text", "day"], ["n"], col("doubtful"), ["text"])
    listing = write_workbooks([sheet], str(tmp_path), lit("all"), sheet_rows=2)
    assert sorted(
        collect_tuples(
            read_sheet_rows(listing, 3).select(
                "file_path", "row_no", "cells", "red_columns"
            )
        )
    ) == [
        ("all/part-0000001.xlsx", 1, ["n", "text", "day"], []),
        ("all/part-0000001.xlsx", 2, ["1", "=1+1", "1500-01-01"], []),
        ("all/part-0000001.xlsx", 3, ["2", None, None], [2]),
        ("all/part-0000002.xlsx", 1, ["n", "text", "day"], []),
        ("all/part-0000002.xlsx", 2, ["3", " <a&b>\r ", "2024-02-29 00:00:00"], [2]),
    ]
    with zipfile.ZipFile(tmp_path / "all/part-0000001.xlsx") as archive:
        parts = {
            name: ElementTree.fromstring(archive.read(name))
            for name in archive.namelist()
        }
    declared_parts = {
        override.get("PartName").lstrip("/")
        for override in parts["[Content_Types].xml"].findall("{*}Override")
    }
    assert declared_parts == {
        name for name in parts if name.startswith("xl/") and name.endswith(".xml")
    }
    assert parts["xl/workbook.xml"].find("{*}sheets/{*}sheet").get("name") == "A & B"


@parametrize_job_runs("load_ledger_xlsx")
def test_loaded_archived_workbooks_match_reference_reader(run):
    assert to_multiset(run.rows) == Counter(
        exports.read_archived_ledger_rows(run.data_dir)
    )
