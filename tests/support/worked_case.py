"""Two small synthetic feeds and their hand-computed reconciliation results."""

from datetime import date

from counterfoil.operators.frames import create_local_df
from counterfoil.schemas import LEDGER_FIELDS, PORTAL_FIELDS
from tests.support.exports import (
    PORTAL_CSV_PREAMBLE,
    build_ledger_workbook,
    write_folder,
)

LEDGER_ROWS = [
    (f"2023-04-0{day} 00:00:00", "Purchase", *rest)
    for day, *rest in [
        (1, "Acme", "101 / 1-Apr", "GA", "1000", "1180.4"),
        (1, "Acme", "101 / 1-Apr", "GA", "1000", "1180.4"),
        (2, "Acme", "102", "GA", "85", "100.5"),
        (3, "Acme", "103", "GA", "500", "590"),
        (5, "Birch", "101", "GB", "200", "236"),
        (6, "Birch", "7/A", "GB", "250", "295"),
        (6, "Birch", "7/B", "GB", "250", "295"),
        (7, "Cedar", "AB/23/9", "GC", "400", "472"),
        (8, "Dune", "500", "GD", "100", "118"),
    ]
]
PORTAL_ROWS = [
    ("GA", "101", "01-04-2023", "1179.6"),
    ("GA", "102", "02-04-2023", "100.6"),
    ("GA", "103", "04-04-2023", "590"),
    ("GB", "101", "05-04-2023", "236"),
    ("GB", "7", "06-04-2023", "295"),
    ("GC", "XY/24/09", "07-04-2023", "472"),
    ("GC", "C000000000000016", "09-04-2023", "1000"),
    ("GE", "E00000000000015", "10-04-2023", "50"),
]
EXPECTED_INVOICES = [
    (
        supplier,
        gstin,
        portal_day and date(2023, 4, portal_day),
        ledger_day and date(2023, 4, ledger_day),
        *rest,
    )
    for supplier, gstin, portal_day, ledger_day, *rest in [
        ("Acme", "GA", 1, 1, "101", "101", 1000, 1180, 1180),
        ("Acme", "GA", 2, None, "102", None, None, None, 101),
        ("Acme", "GA", None, 2, None, "102", 85, 100, None),
        ("Acme", "GA", None, 3, None, "103", 500, 590, None),
        ("Acme", "GA", 4, None, "103", None, None, None, 590),
        ("Birch", "GB", None, 5, None, "101", 200, 236, None),
        ("Birch", "GB", 6, 6, "7", "7/A", 250, 295, 295),
        ("Birch", "GB", 6, 6, "7", "7/B", 250, 295, 295),
        ("Cedar", "GC", 7, 7, "XY/24/09", "AB/23/9", 400, 472, 472),
        ("Dune", "GD", None, 8, None, "500", 100, 118, None),
        ("Cedar", "GC", 9, None, "C000000000000016", None, None, None, 1000),
        (None, "GE", 10, None, "E00000000000015", None, None, None, 50),
    ]
]
EXPECTED_FLAGS = [index not in (0, 6, 7) for index in range(len(EXPECTED_INVOICES))]


def make_feeds(spark, ledger_rows=LEDGER_ROWS, portal_rows=PORTAL_ROWS):
    """Return the ledger and portal DataFrames with only their staging columns."""
    return tuple(
        create_local_df(spark, rows, ", ".join(f"{name} string" for name in fields))
        for rows, fields in ((ledger_rows, LEDGER_FIELDS), (portal_rows, PORTAL_FIELDS))
    )


def write_export_folders(root):
    """Write the feeds to portal and ledger export folders, including duplicate, unrelated and corrupt files."""
    records = [
        f"{gstin},{number},R,{day},{value}\n"
        for gstin, number, day, value in PORTAL_ROWS
    ]
    portal_files = {
        "early.csv": PORTAL_CSV_PREAMBLE + "".join(records[:5]),
        "early (2).csv": PORTAL_CSV_PREAMBLE + "".join(records[:5]),
        "late.csv": PORTAL_CSV_PREAMBLE
        + "".join(records[3:])
        + "too,short\nGA,900,R,31-02-2023,5\n",
        "wide.csv": (PORTAL_CSV_PREAMBLE + "GZ,1,R,01-04-2023,1\n").encode("utf-16"),
        "cleanup.sql": "SELECT 1",
    }
    ledger_files = {
        "april.xlsx": build_ledger_workbook(LEDGER_ROWS),
        "cut.xlsx": build_ledger_workbook(LEDGER_ROWS)[:300],
    }
    return write_folder(root / "portal", portal_files), write_folder(
        root / "ledger", ledger_files
    )
