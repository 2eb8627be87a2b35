"""Export files made up for the tests, and simple readers of whole files to compare the jobs with."""

import csv
import html
import io
import re
import zipfile
from datetime import datetime, timedelta
from pathlib import Path

from counterfoil.schemas import LEDGER_FIELDS
from tests.support.feeds import BASE_TIMESTAMP, read_table_rows

PORTAL_CSV_PREAMBLE = "Inward supplies,,,,\n\nTax id,Number,Type,Date,Value\n"

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Cell style indexes defined in the test workbooks.
DATE_STYLE = 1
CUSTOM_DATE_STYLE = 2
DEBIT_STYLE = 3


def write_folder(folder, contents) -> str:
    Path(folder).mkdir(parents=True, exist_ok=True)
    for name, content in contents.items():
        path = Path(folder) / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


def build_sheet_row(row_no, values) -> str:
    """Build row XML from strings and numbers. None omits a cell; an (attributes, content) pair is written verbatim."""
    cells = []
    for column, value in zip("ABCDEFGHIJ", values):
        if isinstance(value, str):
            value = (
                't="inlineStr"',
                f'<is><t xml:space="preserve">{html.escape(value)}</t></is>',
            )
        elif isinstance(value, int | float):
            value = ("", f"<v>{value}</v>")
        if value:
            cells.append(f'<c r="{column}{row_no}" {value[0]}>{value[1]}</c>')
    return f'<row r="{row_no}">{"".join(cells)}</row>'


def workbook(*sheets, active=0, strings=(), date1904=False) -> bytes:
    """Build an XLSX workbook from each sheet's row XML. Sheet files are numbered in reverse sheet order."""
    file_numbers = range(len(sheets), 0, -1)
    relationships = [
        ("styles", "styles.xml"),
        ("sharedStrings", "/xl/sharedStrings.xml"),
    ]
    relationships += [
        ("worksheet", f"worksheets/sheet{number}.xml") for number in file_numbers
    ]
    parts = {
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(date1904)}"/>'
            f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>'
            + "".join(
                f'<sheet name="S{index}" sheetId="{index}" r:id="r{index + 2}"/>'
                for index in range(len(sheets))
            )
            + "</sheets></workbook>"
        ),
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="r{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in enumerate(relationships)
        )
        + "</Relationships>",
        "xl/styles.xml": (
            f'<styleSheet {_SPREADSHEET_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="d\\-mmm\\-yy"/>'
            '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; Dr&quot;"/></numFmts>'
            '<cellXfs><xf/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>"
        + "".join(f"<si>{item}</si>" for item in strings)
        + "</sst>",
    }
    for number, rows in zip(file_numbers, sheets):
        parts[f"xl/worksheets/sheet{number}.xml"] = (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows}</sheetData></worksheet>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, xml in parts.items():
            archive.writestr(path, xml)
    return buffer.getvalue()


def build_ledger_workbook(rows, footer=(None, "Grand total")) -> bytes:
    """Build a ledger export with a header, data rows starting at row 8, and a footer."""
    body = (
        build_sheet_row(row_no, values)
        for row_no, values in enumerate([*rows, footer], 8)
    )
    return workbook(build_sheet_row(1, ["Purchase register"]) + "".join(body))


def make_edge_case_archives(tables) -> dict[str, list[dict]]:
    """Build both feeds' archive tables, including overlapping, duplicate, corrupt and unusually named files."""

    def build_portal_csv(lines, **dialect):
        buffer = io.StringIO()
        records = (
            [row["gstin"], row["number"], "R", row["date"], row["value"]]
            for row in lines
        )
        csv.writer(buffer, **dialect).writerows(
            [["Inward\nsupplies"], [], ["Tax id"], *records, [], ["short"]]
        )
        return buffer.getvalue().encode()

    lines = tables["portal_lines"]
    base_csv = build_portal_csv(lines[:150])
    portal_files = {
        "a.csv": base_csv,
        "a [copy] 100%.csv": build_portal_csv(
            lines[149::-1] * 2, quoting=csv.QUOTE_ALL, lineterminator="\n"
        ),
        "_part.csv": build_portal_csv(lines[20:60]),
        "rest.csv": b"\xef\xbb\xbf" + build_portal_csv(lines[140:]),
        "wide.csv": base_csv.decode().encode("utf-16"),
        "empty.csv": b"",
        **dict.fromkeys(
            ["~$a.csv", "a.CSV", "year=2023/a.csv", "folder.csv/a.csv"], base_csv
        ),
    }
    ledger_rows = [
        [row[name] for name in LEDGER_FIELDS] for row in tables["ledger_entries"]
    ]
    amount_rows = [[None] * 6 + [amount] for amount in (0.1, 0.2, "n/a")]
    ledger_files = {
        "a.xlsx": build_ledger_workbook(ledger_rows[:200]),
        ".dropped.xlsx": build_ledger_workbook(
            ledger_rows[190:], footer=["2024-01-01"]
        ),
        "balanced.xlsx": build_ledger_workbook(amount_rows, footer=[None] * 6 + [1.3]),
        "differs.xlsx": build_ledger_workbook(amount_rows, footer=[None] * 6 + [1.31]),
        "footer only.xlsx": build_ledger_workbook([]),
        "heading only.xlsx": workbook(build_sheet_row(7, ["Date"])),
        "cut.xlsx": build_ledger_workbook(ledger_rows)[:999],
        "~$a.xlsx": build_ledger_workbook(ledger_rows[:5]),
    }
    return {
        table: [
            {
                "file_path": name,
                "modified_at": BASE_TIMESTAMP.replace(year=2024 - index % 2),
                "content": content,
            }
            for index, (name, content) in enumerate(contents.items())
        ]
        for table, contents in (
            ("portal_files", portal_files),
            ("ledger_files", ledger_files),
        )
    }


def select_archived_files(folder, table, extension):
    return [
        row
        for row in read_table_rows(folder, table)
        if re.fullmatch(rf"(?s)(?!~)[^/]*{re.escape(extension)}", row["file_path"])
    ]


def parse_csv_records(content: bytes):
    """Return a CSV file's (record number, fields) pairs, or None if it isn't valid UTF-8."""
    try:
        return list(
            enumerate(
                csv.reader(io.TextIOWrapper(io.BytesIO(content), encoding="utf-8-sig")),
                1,
            )
        )
    except UnicodeDecodeError:
        return None


def read_archived_portal_rows(folder):
    return [
        (
            file["file_path"],
            record_no,
            *(fields[index].strip() for index in (0, 1, 3, 4)),
        )
        for file in select_archived_files(folder, "portal_files", ".csv")
        for record_no, fields in parse_csv_records(file["content"]) or []
        if record_no > 3 and len(fields) >= 5
    ]


def parse_sheet_cells(content: bytes):
    """Parse a sample workbook's active sheet using only regexes. Return cell text keyed by (row, column letter)."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    workbook_xml = parts["xl/workbook.xml"]
    rel_id = re.findall(r'r:id="(\w+)"', workbook_xml)['activeTab="1"' in workbook_xml]
    sheet_xml = parts[
        "xl/"
        + re.search(
            rf'Id="{rel_id}"[^>]*Target="([^"]+)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    shared_strings = re.findall(
        r"(?s)<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", "")
    )
    epoch = (
        datetime(1904, 1, 1)
        if 'date1904="1"' in workbook_xml
        else datetime(1899, 12, 30)
    )

    def extract_text(xml):
        return html.unescape(
            re.sub(r"<f>.*?</f>|<[^>]*>", "", xml.replace("\r\n", "\n"))
        )

    cells = {}
    for column, row_no, attributes, inner_xml in re.findall(
        r'(?s)<c r="([A-Z]+)(\d+)"([^>]*?)(?:/>|>(.*?)</c>)', sheet_xml
    ):
        text = extract_text(inner_xml)
        if not inner_xml:
            text = "None"
        elif 't="s"' in attributes:
            text = extract_text(shared_strings[int(text)])
        elif re.search('s="[12]"', attributes):
            text = str(epoch + timedelta(float(text)))
        elif "t=" not in attributes and "." in text:
            text = str(float(text))
        cells[int(row_no), column] = text.strip()
    return cells


def read_archived_sheets(folder):
    """Return each readable workbook's rows as seven strings each, from row 8 through the footer."""
    sheets = {}
    for file in select_archived_files(folder, "ledger_files", ".xlsx"):
        if zipfile.is_zipfile(io.BytesIO(file["content"])):
            cells = parse_sheet_cells(file["content"])
            row_numbers = range(8, max(row_no for row_no, _ in cells) + 1)
            sheets[file["file_path"]] = [
                [cells.get((n, column), "None") for column in "ABCDEFG"]
                for n in row_numbers
            ]
    return sheets


def read_archived_ledger_rows(folder):
    sheets = read_archived_sheets(folder).items()
    return [
        (name, row_no, *values)
        for name, rows in sheets
        for row_no, values in enumerate(rows[:-1], 8)
    ]
