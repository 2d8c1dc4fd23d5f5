"""Tests for WARC archive round trips and for reading deliberately corrupted records and frames."""

import datetime as dt
import io
import random
import struct

import pytest
import zstandard

from shelfcast.llm import web_archives
from shelfcast.llm.warc_format import ArchiveEncoder, format_record, read_frames
from shelfcast.llm.web_archives import ArchiveSettings, read_archives, write_archives
from tests.helpers import assert_same_rows, frame
from tests.llm.corpora import documents, words

PAGE_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = dt.datetime(2020, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:example:1>",
    "WARC-Date": "2020-01-02T03:04:05Z",
    "WARC-Target-URI": "http://example.org/",
    "WARC-Block-Digest": "sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N",
}
RECORD = format_record(HEADERS, b"hello")


@pytest.fixture(scope="module")
def encoder():
    return ArchiveEncoder(
        [format_record(HEADERS, b"%d" % n * 50) for n in range(50)], 4_096, 3
    )


def read_payloads_or_errors(archive: bytes):
    return [
        record.problem or record.payload for record in read_frames(io.BytesIO(archive))
    ]


def test_handles_compressed_uncompressed_and_missing_dictionaries(encoder):
    raw_dictionary = zstandard.decompress(encoder.opening[8:])
    skippable_frame = struct.pack("<II", 0x184D2A50, 3) + b"abc"
    frames = encoder.frame(RECORD) + skippable_frame + encoder.frame(RECORD)
    assert read_payloads_or_errors(encoder.opening + frames) == [b"hello"] * 2
    assert (
        read_payloads_or_errors(
            struct.pack("<II", 0x184D2A5D, len(raw_dictionary))
            + raw_dictionary
            + frames
        )
        == [b"hello"] * 2
    )
    assert read_payloads_or_errors(zstandard.compress(RECORD)) == [b"hello"]
    assert "Dictionary mismatch" in read_payloads_or_errors(encoder.frame(RECORD))[0]
    assert read_payloads_or_errors(b"") == []
    (error,) = read_payloads_or_errors(
        encoder.opening[:8] + bytes(len(encoder.opening)) + frames
    )
    assert error.startswith("unusable dictionary")


@pytest.mark.parametrize(
    "right, wrong, problem",
    [
        (b"WARC/1.1", b"WARC/9.9", "no WARC header"),
        (b"Length: 5", b"Length: 4", "content-length is 4"),
        (b"Length: 5", b"Length: 50", "content-length is 50"),
        (b"Length: 5", b"Length: -5", "content-length is missing or malformed"),
        (b"Length: 5", b"Length: 5\r\ncontent-length: 5", "repeated header"),
        (b"WARC-Date: 2020-", b"WARC-Date: 2020/", "warc-date is missing or malformed"),
        (b"WARC-Record-ID", b"Other", "warc-record-id is missing"),
        (b"WARC-Target-URI", b"Other", "missing from a resource record"),
        (b"WARC-Type:", b"WARC-Type", "malformed or repeated header"),
        (b"hello", b"jello", "warc-block-digest doesn't match"),
        (RECORD, RECORD * 2, "content-length is 5"),
    ],
)
def test_reports_malformed_record_and_continues_reading(encoder, right, wrong, problem):
    frames = map(encoder.frame, [RECORD.replace(right, wrong), RECORD])
    error, next_payload = read_payloads_or_errors(encoder.opening + b"".join(frames))
    assert problem in error and next_payload == b"hello"


def test_corrupt_byte_never_yields_bad_payload_or_affects_other_records(encoder):
    intact = encoder.frame(RECORD)
    for offset in range(len(intact)):
        corrupted = (
            intact[:offset] + bytes([intact[offset] ^ 0xFF]) + intact[offset + 1 :]
        )
        first, second, third = read_payloads_or_errors(
            encoder.opening + intact + corrupted + intact
        )
        assert first == third == b"hello" and (
            isinstance(second, str) or second == b"hello"
        )
    assert read_payloads_or_errors(encoder.opening + intact[:-1]) == [
        "the archive ends within a frame"
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_edge_case_pages_round_trip_across_multiple_archives(spark, tmp_path):
    rng = random.Random(13)
    duplicate_html = "é" * 50
    small_html = "x" * 99
    cases = [
        *[
            (n, "http://a/", " ".join(words(rng, 200)), "response")
            for n in range(100, 400)
        ],
        *[(3, "http://b/", duplicate_html, "response")] * 2,
        *[
            (n, "http://c/ ü\r\nWARC-Type: x", duplicate_html, "revisit")
            for n in (9, 4, None)
        ],
        *[(5, None, small_html, "response"), (6, "", small_html, "response")],
        *[(7, "u", None, "response"), (8, "u", "", "response")],
        (10, "u", "\r\n\r\nWARC/1.1\r\n\0" * 300_000, "response"),
    ]
    output_dir = str(tmp_path / "crawl 100%")
    pages_df = documents(spark, [case[:3] for case in cases], PAGE_SCHEMA).repartition(
        2
    )
    archives_df = write_archives(
        pages_df, output_dir, CAPTURED_AT, ArchiveSettings(archive_bytes=40_000)
    )
    assert archives_df.count() > 2 and archives_df.groupBy().sum("records").first()[
        0
    ] == len(cases)

    records_df = read_archives(web_archives.list_archives(spark, output_dir))
    resolved_df = web_archives.resolve_revisits(records_df, "payload").selectExpr(
        "bigint(headers['page-id'])",
        "string(nvl(original.payload, payload))",
        "headers['warc-type']",
    )
    assert_same_rows(
        resolved_df,
        [(page_id, html or "", warc_type) for page_id, _, html, warc_type in cases],
    )
    uris = {
        row.headers["warc-target-uri"] for row in records_df.select("headers").collect()
    }
    assert {"about:blank", "http://c/%20%C3%BC%0D%0AWARC-Type:%20x"} < uris
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, CAPTURED_AT)


def test_truncated_archive_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    path = tmp_path / "cut.warc.zst"
    path.write_bytes((zstandard.compress(RECORD) * 2)[:-3])
    archives_df = frame(spark, zip([str(path), str(path), None]), "path string")
    assert_same_rows(
        read_archives(archives_df, strict=False).select("payload", "problem"),
        [(b"hello", None), (None, "the archive ends within a frame")],
    )
    with pytest.raises(Exception, match="cut.warc.zst at byte"):
        read_archives(archives_df).collect()


def test_empty_input_writes_no_archives(spark, tmp_path):
    archives_df = write_archives(
        frame(spark, [], PAGE_SCHEMA), str(tmp_path), CAPTURED_AT
    )
    assert archives_df.collect() == read_archives(archives_df).collect() == []
