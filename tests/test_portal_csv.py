"""Finding and reading the portal's exports. The files, garbled ones included, are made up for the tests."""

import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from counterfoil import settings
from counterfoil.plans.loading import QUARANTINED_RECORDS, load_portal_folder
from counterfoil.session import configured
from counterfoil.sources.archive import restore_files
from counterfoil.sources.exports import list_exports, union_exports
from counterfoil.sources.portal_csv import read_portal_csv, read_records
from tests.support.exports import (
    PORTAL_CSV_PREAMBLE,
    read_archived_portal_rows,
    parse_csv_records,
    write_folder,
)
from tests.support.feeds import BASE_TIMESTAMP, make_df
from tests.support.runs import parametrize_job_runs
from tests.support.spark import to_multiset, collect_tuples


def test_reads_fields_by_position_and_quarantines_malformed_records(
    tmp_path, warehouse
):
    files = {
        "plain.csv": PORTAL_CSV_PREAMBLE
        + 'GA, 101\xa0,R,01-04-2023,1179.6,18\n\nGB,"7,""1""",R,,\t295\ntoo,short\n',
        "windows.csv": '\N{ZERO WIDTH NO-BREAK SPACE}"Two\r\nlines"\r\n\r\nHead\r\nGC,"A\r\nB",R,d,v',
        "unclosed.csv": PORTAL_CSV_PREAMBLE + 'GD,1,R,d,"5\nGD,2,R,d,6\n',
        "long.csv": PORTAL_CSV_PREAMBLE + f"GE,{'9' * 200_000},R,d,v\n",
        "bad tail.csv": (PORTAL_CSV_PREAMBLE + "GF,1,R,d,v\n").encode() + b"\xff",
        "preamble only.csv": PORTAL_CSV_PREAMBLE,
        "mark only.csv": "\N{ZERO WIDTH NO-BREAK SPACE}",
        "_empty.csv": "",
    }
    assert sorted(
        collect_tuples(
            load_portal_folder(write_folder(tmp_path / "in", files), warehouse)
        )
    ) == [
        ("long.csv", 4, "GE", "9" * 200_000, "d", "v"),
        ("plain.csv", 4, "GA", "101", "01-04-2023", "1179.6"),
        ("plain.csv", 6, "GB", '7,"1"', "", "295"),
        ("unclosed.csv", 4, "GD", "1", "d", "5\nGD,2,R,d,6"),
        ("windows.csv", 4, "GC", "A\nB", "d", "v"),
    ]
    assert sorted(collect_tuples(warehouse.table(QUARANTINED_RECORDS).read())) == [
        ("bad tail.csv", None, None, "not_utf8"),
        ("plain.csv", 7, ["too", "short"], "short_record"),
    ]


@pytest.mark.parametrize("piece_bytes", [29, 400])
def test_split_reads_match_whole_file_reads(spark, tmp_path, monkeypatch, piece_bytes):
    rng = random.Random(piece_bytes)
    tokens = [
        "a",
        "bc",
        "é\N{GRINNING FACE}",
        ",",
        ",",
        '"',
        '""',
        ',"',
        '",',
        "\n",
        "\n",
        "\r\n",
        "\r",
        "x" * 40,
    ]
    files = {
        f"{n}.csv": "".join(rng.choices(tokens, k=rng.randrange(400))).encode(
            "utf-8-sig"
        )
        for n in range(25)
    }
    files["spoilt.csv"] = b"a,b\n" * 200 + b"\xc3\n" + b"a,b\n" * 200
    expected = Counter([("spoilt.csv", None, None)])
    for name, content in files.items():
        expected.update(
            (name, record_number, tuple(fields))
            for record_number, fields in parse_csv_records(content) or []
            if fields
        )

    monkeypatch.setattr(
        "counterfoil.sources.portal_csv.deal_out",
        lambda splits_df: splits_df.repartition(5),
    )
    with configured(spark, {settings.SPLIT_BYTES.key: piece_bytes}):
        actual = collect_tuples(
            read_records(
                list_exports(spark, write_folder(tmp_path, files), ".csv"), skip_rows=0
            )
        )
    assert (
        Counter(
            (name, record_number, fields and tuple(fields))
            for name, record_number, fields in actual
        )
        == expected
    )


def test_unions_exports_with_different_preambles(spark, tmp_path):
    with_preamble_df = read_portal_csv(
        spark,
        write_folder(tmp_path / "a", {"x.csv": PORTAL_CSV_PREAMBLE + "G,1,R,d,v"}),
    )
    no_preamble_df = read_portal_csv(
        spark, write_folder(tmp_path / "b", {"x:1.csv": "G,1,R,d,v"}), skip_rows=0
    )
    rows = sorted(collect_tuples(union_exports(with_preamble_df, no_preamble_df)))
    assert rows == [
        ("x.csv", 4, "G", "1", "d", "v"),
        ("x:1.csv", 1, "G", "1", "d", "v"),
    ]


def test_list_exports_reads_file_sizes_in_parallel(spark, tmp_path, monkeypatch):
    files = {f"{n}.csv": "x" * n for n in range(40)} | {
        "_a.csv": "a",
        ".b.csv": "",
        "c:1 %20.csv": "cc",
    }
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    listing_df = list_exports(
        spark,
        write_folder(tmp_path, files | {"~1.csv": "lock", "1.txt": "other"}),
        ".csv",
    )
    assert to_multiset(listing_df.select("file_path", "size_bytes")) == Counter(
        (name, len(text)) for name, text in files.items()
    )
    assert len(listing_df.inputFiles()) > 1


def test_list_exports_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(PythonException, match="FileNotFoundError"):
        list_exports(spark, str(tmp_path / "mistyped"), ".csv")


def test_restore_files_rejects_path_traversal(spark, tmp_path):
    archive_df = make_df(
        spark,
        "portal_files",
        [{"file_path": "../out.csv", "modified_at": BASE_TIMESTAMP, "content": b""}],
    )
    with pytest.raises(PythonException, match="inside its folder"):
        restore_files(archive_df, str(tmp_path / "in"))
    assert not (tmp_path / "out.csv").exists()


@parametrize_job_runs("load_portal_csv")
def test_archived_exports_match_reference_reader(run):
    assert to_multiset(run.rows) == Counter(read_archived_portal_rows(run.data_dir))
