"""Tests for WARC parsing. All corrupted archives are synthetic."""

import gzip
import random
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tests.support import assert_same_rows
from tripmill.llm.corpus import store
from tripmill.llm.warc import get_warc_header, read_warc
from tripmill.llm.warc_format import (
    HTTP_RESPONSE_HEADER,
    decode_chunked,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)

MESSAGE = (
    HTTP_RESPONSE_HEADER
    + b"5\r\nhello\r\n6;note=1\r\n world\r\n0\r\nTrailer: x\r\n\r\n"
)


def make_response_record(name, block, **headers):
    default_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return format_record(default_headers | headers, block)


def make_segment_records(name, total=len(MESSAGE)):
    """Split ``MESSAGE`` into twelve segments, to catch lexicographic sorting of segment numbers."""
    segments = [MESSAGE[start : start + 5] for start in range(0, 55, 5)] + [
        MESSAGE[55:]
    ]
    records = [make_response_record(name, segments[0], **{"WARC-Segment-Number": 1})]
    for number, segment in enumerate(segments[1:], start=2):
        headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": f"{name} {number}",
            "WARC-Segment-Origin-ID": name,
            "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": total if number == len(segments) else None,
        }
        records.append(format_record(headers, segment))
    return records


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([b"\r\n", b"0", b"a", b"\xff"])), st.integers(1, 20))
def test_chunked_encoding_round_trips_any_payload(payload_parts, chunk_bytes):
    payload = b"".join(payload_parts)
    assert (
        extract_http_payload(
            HTTP_RESPONSE_HEADER + encode_chunked(payload, chunk_bytes)
        )
        == payload
    )


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nhi\r\n", b"9\r\nhi\r\n0\r\n", b"-1\r\n", b"x\r\n"]
)
def test_detects_malformed_chunks(body):
    assert decode_chunked(body) is None


def test_parses_folded_headers_and_bare_line_feeds():
    archive = b"WARC/1.0\nNote: a\n\tb\nCONTENT-LENGTH:2\n\nhi\n\n"
    assert list(parse_records(archive)) == [
        ({"note": "a b", "content-length": "2"}, b"hi")
    ]


def test_reassembles_segments_across_files_and_reports_errors(spark, tmp_path):
    gap_segments = make_segment_records("gap")
    complete_segments = make_segment_records("whole")
    records = [
        *complete_segments,
        complete_segments[3],
        *gap_segments[:4],
        *gap_segments[5:],
        *make_segment_records("unfinished")[:-1],
        *make_segment_records("headless")[1:],
        *make_segment_records("miscounted", total=len(MESSAGE) + 1),
        make_response_record("plain", b"HTTP/1.1 200 OK\r\n\r\n5\r\nas is"),
        make_response_record("cut", MESSAGE[:-25]),
        format_record(
            {"WARC-Type": "warcinfo", "WARC-Record-ID": "info"}, b"software: test"
        ),
    ]
    random.Random(10).shuffle(records)
    (tmp_path / "a.warc").write_bytes(
        b"".join(records[::2]) + make_response_record("lost", MESSAGE)[:-20]
    )
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(make_response_record("lost", MESSAGE))[:30]
    )
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select(
            get_warc_header("WARC-Record-ID"), "problem", "payload"
        ),
        [
            ("whole", None, b"hello world"),
            ("gap", "missing_segment", None),
            ("unfinished", "missing_segment", None),
            ("headless 2", "missing_segment", None),
            ("miscounted", "wrong_length", None),
            ("plain", None, b"5\r\nas is"),
            ("cut", "broken_framing", None),
            ("info", None, b"software: test"),
            *[(None, "damaged_archive", None)] * 2,
        ],
    )
