"""Tests that WARC archives round-trip and corrupt segments are reported. All pages and corruption are synthetic."""

import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellfield.llm.warc import WarcWriteOptions, read_warc, resolve_revisits, write_warc
from bellfield.llm.warc_records import (
    CorruptRecordError,
    extract_http_payload,
    build_http_response,
    record_bytes,
)
from tests.llm.corpus import in_order, make_edge_case_texts, table, collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_RESPONSE_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def segments(
    name: str, parts: list[bytes], total: int | None = None, **extra_headers: str
) -> list[bytes]:
    response_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    } | extra_headers
    continuation_headers = {"WARC-Type": "continuation", "WARC-Segment-Origin-ID": name}
    segment_headers = [
        (continuation_headers if i else response_headers)
        | {"WARC-Segment-Number": i + 1}
        for i in range(len(parts))
    ]
    segment_headers[-1]["WARC-Segment-Total-Length"] = total or sum(map(len, parts))
    return list(map(record_bytes, segment_headers, parts))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\r\n", b"0", b"\r\n\r\n"]) | st.binary()).map(b"".join),
    st.integers(1, 40),
)
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert extract_http_payload(build_http_response(payload, chunk_bytes)) == payload


def test_strips_chunk_extensions_and_trailers_but_preserves_unchunked_body():
    assert (
        extract_http_payload(
            CHUNKED_RESPONSE_HEADER
            + b"2;a=b\r\nhi\r\nA\r\n0123456789\r\n0\r\nX: y\r\n\r\n"
        )
        == b"hi0123456789"
    )
    assert extract_http_payload(b"HTTP/1.1 200 OK\r\n\r\n2\r\nhi") == b"2\r\nhi"


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nhi\r\n", b"3\r\nhi\r\n0\r\n\r\n", b"-2\r\nhi\r\n0\r\n\r\n"]
)
def test_malformed_chunked_body_raises_error(body):
    with pytest.raises(CorruptRecordError):
        extract_http_payload(CHUNKED_RESPONSE_HEADER + body)


@pytest.mark.parametrize(
    "layout", [WarcWriteOptions(), WarcWriteOptions(segment_bytes=64, chunk_bytes=50)]
)
def test_pages_round_trip(spark, tmp_path, layout):
    texts = make_edge_case_texts() + [
        (600 + n, "é" * 50 if n % 2 else "x" * 99) for n in range(6)
    ]
    texts.append((700, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n0\r\n\r\n"))
    urls = [
        None,
        "http://example.com/ü b\r\nWARC-Type: forged",
        "http://example.com/?a=1",
    ]
    rows = [(page_id, urls[page_id % 3], text) for page_id, text in texts]
    write_warc(
        table(spark, [*rows, (None, None, "no id")], PAGES_SCHEMA),
        str(tmp_path / "a b"),
        layout,
    )

    expected, first_id_by_payload = [], {}
    for page_id, payload in sorted(
        (page_id, (text or "").encode()) for page_id, text in texts
    ):
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                "ok",
                payload,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_ref,
            )
        )
        if len(payload) >= 100:
            first_id_by_payload.setdefault(payload, page_id)
    records_df = resolve_revisits(read_warc(spark, str(tmp_path / "a b")))
    columns = (
        "page_id",
        "status",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert collect_sorted_rows(records_df, *columns) == in_order(expected)
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.rglob("*.warc.gz")
    )
    assert (b"WARC-Type: continuation" in archive_bytes) == (layout.segment_bytes == 64)


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    message = build_http_response(b"twelve bytes", 5)
    parts = [message[start : start + 10] for start in range(0, len(message), 10)]
    valid_segments = segments("<sound>", parts)
    gap_segments = segments("<gap>", parts)
    truncated_segments = segments("<torn>", parts)
    records = [
        *valid_segments,
        valid_segments[3],
        *gap_segments[:2],
        *gap_segments[3:],
        *truncated_segments[:-1],
        *segments("<headless>", parts)[1:],
    ]
    records += [
        *segments("<short>", parts, total=999),
        *segments("<chunks>", [CHUNKED_RESPONSE_HEADER, b"zz"]),
    ]
    records += [*segments("<twice>", parts), segments("<twice>", [b"a", b"b", b"c"])[1]]
    records += segments(
        "<digest>", parts, **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
    )
    records.append(
        record_bytes(
            {
                "WARC-Type": "revisit",
                "WARC-Record-ID": "<lost>",
                "WARC-Refers-To": "<gap>",
            },
            b"",
        )
    )
    (tmp_path / "one.warc").write_bytes(
        b"".join(records[::-2]) + record_bytes({}, b"cut off here")[:-9]
    )
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[-2::-2]))
    )
    result_df = resolve_revisits(read_warc(spark, str(tmp_path)))
    assert collect_sorted_rows(
        result_df.filter("payload IS NOT NULL"), "record_id", "payload"
    ) == [("<sound>", b"twelve bytes")]
    assert dict(collect_sorted_rows(result_df, "record_id", "status")) == {
        "<sound>": "ok",
        "<gap>": "missing_segment",
        "<torn>": "missing_segment",
        "<headless>": "missing_segment",
        "<short>": "wrong_length",
        "<chunks>": "broken_chunks",
        "<twice>": "conflicting_segments",
        "<digest>": "wrong_digest",
        "<lost>": "unresolved",
        None: "broken_file",
    }


def test_keeps_complete_records_from_truncated_archive(spark, tmp_path):
    members = [
        gzip.compress(record_bytes({"WARC-Record-ID": record_id}, b"text"))
        for record_id in ("<a>", "<b>")
    ]
    (tmp_path / "cut.warc.gz").write_bytes(members[0] + members[1][:30])
    assert dict(
        collect_sorted_rows(read_warc(spark, str(tmp_path)), "record_id", "status")
    ) == {"<a>": "ok", None: "broken_file"}


def test_empty_input_returns_no_records(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []
