import gzip
import io
from base64 import b32encode
from collections import Counter
from hashlib import sha1

import pytest

from tests.llm.corpus import to_multiset, generate_text, with_conflicting_columns
from tillstream.llm.queries import archived_pages, read_table
from tillstream.llm.warc import (
    ArchiveLayout,
    index_records,
    read_archives,
    write_archives,
)
from tillstream.llm.warc_records import (
    MalformedRecordError,
    build_chunked_response,
    read_records,
    extract_response_payload,
    write_record,
)

PAGE_SCHEMA = "page_id long, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "problem",
)
CHUNKED_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
)


def expected_index(rows: list[tuple], revisit_bytes: int = 0) -> Counter:
    expected, page_id_by_payload = Counter(), {}
    for page_id, _, html in sorted(
        rows, key=lambda row: (row[0] is None, -(row[0] or 0))
    ):
        payload = (html or "").encode()
        metadata = (page_id, len(payload), b32encode(sha1(payload).digest()).decode())
        if payload in page_id_by_payload and len(payload) >= revisit_bytes:
            expected[*metadata, "revisit", page_id_by_payload[payload], None] += 1
        else:
            page_id_by_payload[payload] = page_id
            expected[*metadata, "response", None, None] += 1
    return expected


def make_segments(name: str, response: bytes, **extra_headers: str) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    return [
        gzip.decompress(member)
        for member in write_record(headers | extra_headers, response, 64)
    ]


@pytest.mark.parametrize("tables", ["recorded_dir", "odd_corpus"])
def test_index_covers_every_page(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    pages = (
        read_table(spark, data_dir, "pages").select("page_id", "url", "html").collect()
    )
    assert to_multiset(archived_pages(spark, data_dir)) == expected_index(pages)


@pytest.mark.parametrize("revisit_bytes", [0, 5])
def test_segments_round_trip_across_files(spark, tmp_path, no_broadcast, revisit_bytes):
    # This payload and its URL are crafted to mimic the surrounding HTTP and WARC framing.
    adversarial_payload = "é\r\n0\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 9
    rows = [(n, f"http://example.com/{n}", generate_text(n % 3, 120)) for n in range(9)]
    rows += [(20, "http://example.com/a b\r\nWARC-Type: x", adversarial_payload)] * 3
    rows += [(21, None, None), (22, "", ""), (None, None, "tiny"), (None, None, "tiny")]
    pages_df = with_conflicting_columns(spark.createDataFrame(rows, PAGE_SCHEMA))
    output_dir = tmp_path / "two words"
    write_archives(pages_df, str(output_dir), ArchiveLayout(7, 100, 900, revisit_bytes))

    records_df = read_archives(spark, str(output_dir))
    assert len(list(output_dir.glob("*.warc.gz"))) > 10
    assert {
        row.payload for row in records_df.filter("record_type = 'response'").collect()
    } == {(html or "").encode() for *_, html in rows}
    assert records_df.select("record_id").distinct().count() == len(rows)
    assert to_multiset(
        index_records(records_df).select(*INDEX_COLUMNS)
    ) == expected_index(rows, revisit_bytes)


def test_splits_long_record_into_continuation_records_per_spec():
    stream = io.BytesIO(b"".join(make_segments("<a>", bytes(130))))
    header_names = (
        "type",
        "segment-number",
        "segment-origin-id",
        "segment-total-length",
    )
    assert [
        (*(headers.get(f"warc-{name}") for name in header_names), len(block))
        for headers, block in read_records(stream)
    ] == [
        ("response", "1", None, None, 64),
        ("continuation", "2", "<a>", None, 64),
        ("continuation", "3", "<a>", "130", 2),
    ]


def test_reassembles_segments_by_number_and_reports_corruption(spark, tmp_path):
    # These archives are intentionally corrupt.
    payload = generate_text(0, 120).encode()
    response = build_chunked_response(payload, 50)
    valid, missing_middle, missing_first, missing_last, wrong_length = (
        make_segments(record_id, response) for record_id in "abcde"
    )
    wrong_length[-1] = wrong_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    segments = [
        *reversed(valid),
        valid[3],
        *missing_middle[:2],
        *missing_middle[3:],
        *missing_first[1:],
        *missing_last[:-1],
        *wrong_length,
    ]
    segments += make_segments("f", response[:-9])
    segments += make_segments(
        "g", response, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
    )
    (tmp_path / "one.warc").write_bytes(b"".join(segments[::2]))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, segments[1::2])))
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(valid[0])[:-20])

    records_by_id = {
        row.record_id: row for row in read_archives(spark, str(tmp_path)).collect()
    }
    assert "cut.warc.gz" in records_by_id.pop(None).problem
    assert len(valid) > 10
    assert {
        record_id: row.payload or row.problem
        for record_id, row in records_by_id.items()
    } == {
        "a": payload,
        "b": "missing or conflicting segment",
        "c": "missing or conflicting segment",
        "d": "missing or conflicting segment",
        "e": "wrong total length",
        "f": "broken chunk framing",
        "g": "wrong payload digest",
    }


def test_reports_segments_without_ids_individually(spark, tmp_path):
    # This archive is intentionally corrupt.
    (tmp_path / "nameless.warc").write_bytes(make_segments("", bytes(130))[0] * 3)
    errors_df = read_archives(spark, str(tmp_path)).select("payload", "problem")
    assert to_multiset(errors_df) == {(None, "segment without origin"): 3}


@pytest.mark.parametrize(
    "head",
    [
        b"Content-Length: 99999999999999\r\n\r\n",
        b"Content-Length: 2000000000\r\n\r\n",
        b"Content-Length: " + b"9" * 5000 + b"\r\n\r\n",
        b"Content-Length: -1\r\n\r\n",
        b"Content-Length: 0\r\n",
        b"Content-Length: 0\r\nNote: " + b"x" * (5 << 20) + b"\r\n\r\n",
    ],
    ids=["vast", "beyond the file", "endless", "negative", "cut head", "endless head"],
)
def test_rejects_malformed_header_without_exhausting_memory(head):
    # These headers are intentionally malformed.
    with pytest.raises(MalformedRecordError):
        next(
            read_records(
                io.BufferedReader(io.BytesIO(b"WARC/1.1\r\n" + head + b"block"))
            )
        )


def test_payload_excludes_chunk_extensions_and_trailers():
    body = (
        b"4;name=value\r\nWiki\r\n00A \r\npedia \r\nin\r\n0\r\nExpires: never\r\n\r\n"
    )
    assert extract_response_payload(CHUNKED_HTTP_HEADER + body) == b"Wikipedia \r\nin"
    assert extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body


@pytest.mark.parametrize(
    "body", [b"", b"4\r\nWik", b"3\r\nWiki\r\n0\r\n\r\n", b"-1\r\n", b"f\r\n"]
)
def test_rejects_malformed_chunks(body):
    with pytest.raises(MalformedRecordError):
        extract_response_payload(CHUNKED_HTTP_HEADER + body)
