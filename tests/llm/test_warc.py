import base64
import gzip
import hashlib
from collections import Counter

import pytest

from counterfoil.llm.queries import archived_pages
from counterfoil.llm.warc import ArchiveLayout, build_page_index, read_warc, write_warc
from counterfoil.llm.warc_records import (
    HTTP_RESPONSE_HEADER,
    build_chunked_response,
    format_record,
    extract_response_payload,
)
from counterfoil.operators.frames import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support.spark import to_multiset, records

PAGE_SCHEMA = "page_id bigint, url string, html string"


def build_expected_index(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        canonical_id = max(duplicate_ids, default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *(
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        ), None


def make_segmented_response(name, block, total=None, **first_segment_headers):
    """Split a response into three WARC segment records."""
    segment_size = len(block) // 3 + 1
    segment_headers = [
        {
            "WARC-Type": "response",
            "WARC-Record-ID": name,
            "Content-Type": "application/http",
            **first_segment_headers,
        }
    ]
    segment_headers += [
        {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name} for _ in range(2)
    ]
    segment_headers[-1]["WARC-Segment-Total-Length"] = total or len(block)
    return [
        format_record(
            headers | {"warc-segment-number": i + 1},
            block[i * segment_size :][:segment_size],
        )
        for i, headers in enumerate(segment_headers)
    ]


def test_edge_case_pages_round_trip_across_segments_and_files(spark, tmp_path):
    # Synthetic payloads that mimic HTTP chunk and WARC record framing.
    framing_payloads = ["0\r\n\r\n", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"]
    html_bodies = [
        *EDGE_CASE_TEXTS,
        *framing_payloads,
        generate_text(20_000, 0),
        *[generate_text(90, "copied")] * 30,
    ]
    pages = [
        (page_id, f"https://example.com/{page_id}", html)
        for page_id, html in enumerate(html_bodies)
    ]
    pages += [
        (100, None, "x"),
        (100, None, "x"),
        (None, "https://example.com/é\r\nWARC-Type: x", "x"),
        (None, "", "y"),
    ]
    output_dir = str(tmp_path / "new [1]")
    layout = ArchiveLayout(chunk_bytes=37, segment_bytes=101, file_bytes=20_000)
    manifest = records(
        write_warc(
            with_conflicting_columns(create_local_df(spark, pages, PAGE_SCHEMA)),
            output_dir,
            layout=layout,
        )
    )
    assert len(manifest) > 10 and sum(row.records for row in manifest) > 1000
    warc_df = read_warc(spark, output_dir)
    assert to_multiset(build_page_index(warc_df)) == Counter(
        build_expected_index(pages)
    )
    assert {row.payload for row in records(warc_df)} == {
        None,
        *((html or "").encode() for *_, html in pages),
    }
    with pytest.raises(FileExistsError):
        write_warc(create_local_df(spark, pages, PAGE_SCHEMA), output_dir)


def test_reassembles_segments_across_files_and_reports_corruption(spark, tmp_path):
    # These records are intentionally corrupted.
    payload = bytes(range(256))
    block = build_chunked_response(payload, 50)
    valid_segments = make_segmented_response("<whole>", block)
    raw_records = [
        *valid_segments[:0:-1],
        valid_segments[1],
        *make_segmented_response("<gap>", block)[::2],
        *make_segmented_response("<headless>", block)[1:],
        *make_segmented_response("<endless>", block)[:2],
        *make_segmented_response("<length>", block, total=5),
        *make_segmented_response("<conflict>", block),
        make_segmented_response("<conflict>", block[::-1])[1],
        *make_segmented_response("<framing>", block.replace(b"32\r\n", b"33\r\n")),
        *make_segmented_response(
            "<digest>", block, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
        ),
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(valid_segments[0]))
    assert to_multiset(
        read_warc(spark, str(tmp_path)).select("record_id", "problem", "payload")
    ) == Counter(
        [
            ("<whole>", None, payload),
            *(
                (record_id, "missing_segment", None)
                for record_id in ("<gap>", "<headless>", "<endless>")
            ),
            ("<length>", "wrong_length", None),
            ("<conflict>", "conflicting_segments", None),
            ("<framing>", "bad_framing", None),
            ("<digest>", "wrong_digest", payload),
        ]
    )


def test_parses_chunk_extensions_trailers_and_unchunked_bodies():
    assert (
        extract_response_payload(
            HTTP_RESPONSE_HEADER
            + b"A;x=1\r\n0123456789\r\n2\r\n\r\n\r\n0\r\nA: b\r\n\r\n"
        )
        == b"0123456789\r\n"
    )
    assert extract_response_payload(b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc") == b"3\r\nabc"


def test_small_payloads_are_not_deduplicated_and_empty_input_returns_no_rows(
    spark, tmp_path
):
    pages_df = create_local_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    for name, input_df, expected in (
        "some",
        pages_df,
        {1: None, 2: None, 3: 4, 4: None},
    ), ("none", pages_df.limit(0), {}):
        write_warc(input_df, str(tmp_path / name), min_revisit_bytes=3)
        assert {
            row.page_id: row.refers_to
            for row in records(build_page_index(read_warc(spark, str(tmp_path / name))))
        } == expected


def test_job_indexes_every_page(spark, sample_dir):
    pages = read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    assert to_multiset(archived_pages(spark, sample_dir)) == Counter(
        build_expected_index(pages)
    )
