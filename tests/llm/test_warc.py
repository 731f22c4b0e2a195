"""Tests for writing, normalising and reading WARC archives. The pages and file corruption are synthetic."""

import gzip
import hashlib
import json
from datetime import datetime, timezone
from pathlib import Path

import pytest

from ordermill.llm import queries, warc
from ordermill.llm.warc_files import (
    new_file,
    read_member,
    serialise_record,
    split_into_members,
)
from ordermill.session import create_local_df
from tests.compare import assert_matches_reference, assert_rows, collect_sorted_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

CAPTURED_AT = datetime(2024, 4, 1, tzinfo=timezone.utc)
BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 3\r\n\r\n",
    generate_text(1, 300_000).encode(),
    gzip.compress(b"inner"),
]
RECORDS = [
    serialise_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:{len(block)}>"}, block
    )
    for block in BLOCKS
]
WARC_BYTES = b"".join(RECORDS)


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id bigint, url string, html string")
    )


def normalise_and_read_members(
    folder: Path, content: bytes
) -> tuple[list[bytes], str | None]:
    """Normalise an archive and return the gzip members listed in its sidecar index, plus any corruption error."""
    (folder / "in").write_bytes(content)
    record_count, size, error = split_into_members(
        f"file:{folder}/in", f"file:{folder}/out", 1
    )
    archive = (folder / "out").read_bytes()
    entries = map(json.loads, (folder / "out.idx").read_text().splitlines())
    members = [archive[entry["offset"] :][: entry["length"]] for entry in entries]
    assert (b"".join(members), len(members), len(archive)) == (
        archive,
        record_count,
        size,
    )
    return members, error


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(WARC_BYTES, 1),
        gzip.compress(WARC_BYTES[:999]) + gzip.compress(WARC_BYTES[999:], 1),
        WARC_BYTES,
    ],
    ids=["one stream", "cut inside a record", "uncompressed"],
)
def test_each_record_is_written_unchanged_to_its_own_gzip_member(tmp_path, content):
    members, error = normalise_and_read_members(tmp_path, content)
    assert (list(map(gzip.decompress, members)), error) == (RECORDS, None)
    assert [read_member(member)[1] for member in members] == BLOCKS
    assert normalise_and_read_members(tmp_path, content)[0] == members


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(WARC_BYTES, 1)[:200_000],
        gzip.compress(WARC_BYTES[:5000]),
        b"".join(RECORDS[:2]) + b"<html>\r\n",
    ],
    ids=["cut stream", "cut record", "not a record"],
)
def test_reports_corruption_and_keeps_preceding_records(tmp_path, content):
    members, error = normalise_and_read_members(tmp_path, content)
    assert list(map(gzip.decompress, members)) == RECORDS[:2]
    assert error


@pytest.mark.parametrize("line_end", [b"\r\n", b"\n"])
def test_http_response_body_starts_after_first_blank_line(line_end):
    body = b"\n<p>one</p>\r\n\r\n<p>two</p>\n\n"
    block = line_end.join([b"HTTP/1.0 200 OK", b"Server: old", b"", body])
    record = serialise_record(
        {"Content-Type": "Application/HTTP; msgtype=response"}, block
    )
    assert read_member(gzip.compress(record))[1] == body


def test_failed_write_preserves_existing_file_and_leaves_no_temp_file(tmp_path):
    (tmp_path / "out").write_bytes(b"whole")
    with pytest.raises(ConnectionError), new_file(f"file:{tmp_path}/out") as stream:
        stream.write(b"half")
        raise ConnectionError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "out": b"whole"
    }


def test_edge_case_pages_round_trip_through_archives(spark, like_a_cluster, tmp_path):
    large_html = "é" * 50
    small_html = "x" * 99
    long_html = generate_text(1, 200_000)
    rows = [
        (5, "h://a", large_html),
        (3, "h://b\r\nWARC-Type: x", large_html),
        (None, None, large_html),
        (5, "h://a", large_html),
    ]
    rows += [
        (6, "h://c", small_html),
        (7, "h://c", small_html),
        (8, "h://d", None),
        (9, "h://é", ""),
        (10, "", long_html),
    ]
    written_archives = warc.write_archives(
        pages(spark, rows), f"{tmp_path}/my streams", CAPTURED_AT, file_bytes=500
    )
    assert sum(row.records for row in written_archives.collect()) == len(rows)
    listed_archives = warc.list_archives(spark, f"{tmp_path}/my streams")
    assert (
        warc.normalise_archives(
            listed_archives.union(listed_archives), f"{tmp_path}/members"
        ).count()
        == written_archives.count()
    )

    index = warc.read_index(spark, f"{tmp_path}/members")
    assert (
        collect_sorted_rows(warc.read_records(index.filter("url = 'h://c'")), "payload")
        == [(small_html.encode(),)] * 2
    )
    records = warc.resolve_revisits(warc.read_records(index, split_bytes=300))
    expected = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 3
        type_and_reference = ("revisit", 3) if is_revisit else ("response", None)
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert_rows(
        records.select(
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to_page",
        ),
        expected,
    )
    with pytest.raises(FileExistsError):
        warc.normalise_archives(listed_archives, f"{tmp_path}/members")


def test_archive_round_trip_query_matches_reference(spark, larger_shop, tmp_path):
    pages(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    for dataset_dir in (larger_shop, str(tmp_path)):
        assert_matches_reference(
            queries.archive_round_trip(spark, dataset_dir),
            "archive_round_trip",
            dataset_dir,
        )
