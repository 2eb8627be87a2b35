"""Rows of the input tables. All suppliers, tax ids and garbled values here are made up for the tests."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from counterfoil.schemas import LEDGER_FIELDS, TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

BASE_TIMESTAMP = datetime(2024, 5, 10, 12, tzinfo=UTC)


def make_arrow_table(table_name, rows) -> pa.Table:
    fields = (field.split() for field in TABLE_SCHEMAS[table_name].split(","))
    return pa.Table.from_pylist(
        rows,
        pa.schema([(column, _ARROW_TYPES[data_type]) for column, data_type in fields]),
    )


def make_df(spark, table_name, rows):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder, tables) -> str:
    """Write every input table to a folder as Parquet. Tables not in ``tables`` are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_table_rows(folder, table_name) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def entry(
    entry_id, number, total="118", gstin="GA", day="2024-05-01", **overrides
) -> dict:
    fields = {
        "date": day,
        "particulars": "Purchase",
        "supplier": "Acme",
        "value": "100",
        "gross_total": str(total),
    }
    return {
        "entry_id": entry_id,
        "invoice_number": number,
        "gstin": gstin,
        "received_at": BASE_TIMESTAMP,
        **fields,
        **overrides,
    }


def line(
    line_id, number, total="118", gstin="GA", day="2024-05-01", **overrides
) -> dict:
    fields = {"date": "-".join(reversed(day.split("-"))), "value": str(total)}
    return {
        "line_id": line_id,
        "number": number,
        "gstin": gstin,
        "received_at": BASE_TIMESTAMP,
        **fields,
        **overrides,
    }


_TAX_IDS = [
    *["41ZVOQK4071M1ZJ"] * 8,
    *(
        "41zvoqk4071m1zj",
        "42ZVOQK4071M2ZA",
        "56MHYXB5197P1ZG",
        "GÄ",
        "gä",
        "None",
        "",
        None,
    ),
]
_NAMES = [
    *(
        "Acme Cables Pvt Ltd",
        "ACME CABLES PVT. LTD.",
        "Acme Cables Pvt Lt",
        'O\'Neil, "Sons"\r\n& <Co>',
    ),
    *("Birch", "खाता", "None", "", None),
]
_NUMBER_FORMATS = [
    *["{}"] * 6,
    *(
        "00{}",
        "{}/A",
        "{}/B",
        "{}/23-24",
        "AB/23/{}",
        "XY/24/0{}",
        "INV-{}-A",
        "inv{}",
        "W_{}",
        "W-{}",
    ),
    *(
        "A\\B{}",
        "AB{}",
        "{}%X",
        "{}\\",
        "\N{GRINNING FACE}{}",
        "LONGNUMBER0000{}",
        "L\n{}",
    ),
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "None",
    "0None",
    "000",
    "%",
    "_",
    "ABC",
    "/",
    "A/",
    "--",
    "\\",
]
_DATES = [
    *(
        date(2024, 3, 31) + timedelta(offset)
        for offset in (0, 0, 0, 0, 1, 7, 8, 31, 32, 185, 275, 335)
    ),
    date(1500, 3, 1),
]
_TOTALS = [
    118,
    118,
    118,
    118,
    59,
    59,
    236,
    100.5,
    101.5,
    123,
    124,
    -118,
    0,
    -0.2,
    2_500_000,
]
_EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "31-02-2024",
    "2024-02-30",
    "1-Apr-23",
    "01-04-0999",
    "0999-04-01",
    "2024-04-01T00:00",
]
_EDGE_CASE_AMOUNTS = [
    None,
    "",
    "\t",
    "1,180.00",
    "NaN",
    "Infinity",
    "1e12",
    "118d",
    "0x76",
    "1.18E+02",
    "+118.",
    ".5",
    "１１８",
]


def make_edge_case_tables(seed=1) -> dict[str, list[dict]]:
    """Generate input tables from small value pools, so that ties, boundary values and malformed strings co-occur."""
    rng = random.Random(seed)

    def add_noise(text, edge_cases=()):
        if edge_cases and rng.random() < 0.05:
            return rng.choice(edge_cases)
        if text is not None and rng.random() < 0.08:
            return (
                rng.choice([" ", "\t", "\xa0", "\N{EM SPACE}"])
                + text
                + rng.choice(["", "\n", "\x85"])
            )
        return text

    def random_timestamp():
        days = rng.choice([0, 60, 120, 121, 180, 275, 365, 400])
        return datetime(2024, 4, 1, tzinfo=UTC) + timedelta(
            days=days, microseconds=rng.choice([-1, 0, 0, 1])
        )

    def random_invoice():
        number = rng.choice(_NUMBER_FORMATS).format(rng.randrange(1, 140))
        gstin, day, total = map(rng.choice, (_TAX_IDS, _DATES, _TOTALS))
        return {"gstin": gstin, "number": number, "day": day, "total": total}

    def make_ledger_row(gstin, number, day, total):
        return {
            "date": add_noise(
                rng.choice([f"{day} 00:00:00", f"{day.year}/{day.month}.{day.day}"]),
                _EDGE_CASE_DATES,
            ),
            "particulars": rng.choice(["Purchase", "Goods,\nreturned", None]),
            "supplier": add_noise(rng.choice(_NAMES)),
            "invoice_number": add_noise(
                number + rng.choice(["", "", "", " / 1-Apr", "  / dup / x"]),
                _EDGE_CASE_NUMBERS,
            ),
            "gstin": add_noise(gstin),
            "value": add_noise(
                f"{total / rng.choice([1.18, 1.18, 1.05]):.2f}", _EDGE_CASE_AMOUNTS
            ),
            "gross_total": add_noise(str(total), _EDGE_CASE_AMOUNTS),
            "received_at": random_timestamp(),
        }

    def make_portal_row(gstin, number, day, total):
        return {
            "gstin": add_noise(gstin),
            "number": add_noise(number, _EDGE_CASE_NUMBERS),
            "date": add_noise(
                rng.choice([f"{day:%d-%m-%Y}", f"{day.day}.{day.month}/{day.year}"]),
                _EDGE_CASE_DATES,
            ),
            "value": add_noise(f"{total:.2f}", _EDGE_CASE_AMOUNTS),
            "rate": rng.choice(["18", "18", " 18", "5", "", None]),
            "taxable_value": add_noise(f"{total / 1.18:.2f}", _EDGE_CASE_AMOUNTS),
            "tax_amount": add_noise(f"{total - total / 1.18:.2f}", _EDGE_CASE_AMOUNTS),
            "received_at": random_timestamp(),
        }

    entries, lines = [], []
    for _ in range(260):
        invoice, other_invoice = random_invoice(), random_invoice()
        lines += [
            make_portal_row(**invoice) for _ in range(rng.choice([0, 1, 1, 2, 3]))
        ]
        mismatches = {
            field: other_invoice[field]
            for field in rng.sample(list(invoice), rng.choice([0, 0, 1, 1, 2]))
        }
        entries += [
            make_ledger_row(**invoice | mismatches)
            for _ in range(rng.choice([0, 1, 1, 1, 2]))
        ]
    for case in range(12):
        day = date(2023, case + 1, 15)
        lines += [
            make_portal_row("SPLIT", f"S{case}", day, 300 + case % 5),
            make_portal_row("ABSENT", f"N{case}", day, 7),
        ]
        entries += [
            make_ledger_row("SPLIT", f"S{case}/{part}", day, 100) for part in "ABC"
        ]
        lines += [
            make_portal_row("LUMP", f"L{case}{part}", day, total)
            for part, total in zip("ABC", (90, 40, -30))
        ]
        entries += [
            make_ledger_row("LUMP", f"M{case}{part}", day, 100 + rng.randrange(-4, 5))
            for part in "AB"
        ]
        lines += [
            make_portal_row(
                "AMENDER", f"V{case}", day + timedelta(delay), 80 + delay * (case % 2)
            )
            for delay in (0, 1, 0)
        ]
        entries += [make_ledger_row("AMENDER", f"V{case}", day, 80)]
        entries += [make_ledger_row("QUIET", f"Q{case // 2}", day, 50)] * (case != 4)
        lines += [make_portal_row("QUIET", f"Q{case}", day, 50)] * (case == 8)

    entries = [
        {"entry_id": row_id, **row}
        for row_id, row in zip(rng.sample(range(-50, 5000), len(entries)), entries)
    ]
    lines = [
        {"line_id": row_id, **row}
        for row_id, row in zip(rng.sample(range(-50, 5000), len(lines)), lines)
    ]
    target_ids = (
        [row["entry_id"] for row in entries[:25]]
        + [entries[0]["entry_id"]] * 10
        + [9001, 9002, 9003]
    )
    corrections = [
        {
            "change_id": change_id,
            "entry_id": rng.choice(target_ids),
            "change_type": rng.choice(
                ["upsert"] * 5 + ["delete", "delete", "UPSERT", None]
            ),
            "changed_at": random_timestamp(),
            **{
                name: value
                for name, value in make_ledger_row(**random_invoice()).items()
                if name in LEDGER_FIELDS
            },
        }
        for change_id in range(90)
    ]
    corrections += rng.sample(corrections, 15)
    reviews = [
        {
            "review_id": review_id,
            "entry_id": rng.choice(target_ids),
            "line_id": rng.choice(lines[:20])["line_id"],
            "same_invoice": rng.choice([True, False, False, None]),
            "reviewed_at": random_timestamp(),
        }
        for review_id in range(150)
    ]
    tables = {
        "ledger_entries": entries,
        "portal_lines": lines,
        "ledger_corrections": corrections,
        "pair_reviews": reviews,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    for row in lines:
        row["invoice_type"] = add_noise(
            rng.choice(["R", "R", "R", "C", "C", "D", "c", None])
        )
    note_refs = [
        {
            "line_id": row["line_id"],
            "original_number": add_noise(
                rng.choice(lines[:60])["number"], _EDGE_CASE_NUMBERS
            ),
        }
        for row in [*rng.sample(lines, 300), {"line_id": 9001}]
    ]
    payments = [
        {
            "payment_id": payment_id,
            "entry_id": rng.choice([*entries, {"entry_id": None}, {"entry_id": 9001}])[
                "entry_id"
            ],
            "paid_at": random_timestamp() + timedelta(rng.choice([0, 0, 56])),
            "amount": add_noise(str(rng.choice(_TOTALS)), _EDGE_CASE_AMOUNTS),
        }
        for payment_id in range(500)
    ]
    return tables | {"portal_note_refs": note_refs, "payments": payments}
