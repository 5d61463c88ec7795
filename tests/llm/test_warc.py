"""Tests for WARC archives: lossless round trips, byte-identical reruns and rejection of partial writes."""

import gzip
import hashlib
import io
import shutil
from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpora import add_conflicting_columns, create_df, generate_text
from wardlight.llm.warc import (
    ArchiveSettings,
    read_archive,
    restore_pages,
    write_archive,
)
from wardlight.llm.warc_records import PageRef, build_page_member, read_records

SCHEMA = "page_id long, url string, html string"
SETTINGS = ArchiveSettings(file_bytes=6000, min_shards=4)
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *(
        (
            page_id,
            f"https://example.org/{page_id}",
            generate_text(200, page_id) if page_id % 3 else LARGE,
        )
        for page_id in range(90)
    ),
    (100, "https://example.org/a", SMALL),
    (101, "https://example.org/a", SMALL),
    (102, None, None),
    (103, "https://example.org/", ""),
    (
        104,
        "https://example.org/",
        "looks like a record\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *[(105, "https://example.org/long", generate_text(300_000, 0))] * 2,
    (-1, "https://example.org/", "negative"),
    (None, None, LARGE),
]


def read_archive_files(archive_dir) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in Path(archive_dir).glob("*.warc.gz")
    }


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("archive") / "with space")
    return archive_dir, sorted(
        write_archive(
            add_conflicting_columns(create_df(spark, PAGES, SCHEMA)),
            archive_dir,
            SETTINGS,
        ).collect()
    )


def test_pages_round_trip(spark, archive):
    restored = restore_pages(read_archive(spark, archive[0])).collect()
    expected = [(page_id, url, (html or "").encode()) for page_id, url, html in PAGES]
    assert_same_rows(
        [(page_id, url, bytes(payload)) for page_id, url, payload in restored], expected
    )


def test_large_duplicate_payloads_become_revisits_of_max_id(spark, archive):
    records = read_archive(spark, archive[0], payloads=False).collect()
    revisits = [
        (row.id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    assert_same_rows(
        revisits,
        [*((page_id, 87) for page_id in range(0, 87, 3)), (105, 105), (None, 87)],
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    assert all(row.payload_bytes == len(payloads[row.id]) for row in records)
    assert all(
        row.payload_digest == hashlib.sha1(payloads[row.id]).hexdigest()
        for row in records
    )
    assert len({row.record_id for row in records}) == len(PAGES)


def test_files_are_range_partitioned_and_roll_over_by_compressed_size(archive):
    archive_dir, manifest = archive
    files = read_archive_files(archive_dir)
    assert {row.file: (row.bytes, row.sha256) for row in manifest} == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    }
    assert 1 < len({row.shard for row in manifest}) <= 4 < len(manifest) and not list(
        Path(archive_dir).glob("*.open")
    )
    assert all(row.bytes <= SETTINGS.file_bytes or row.records == 1 for row in manifest)
    id_bounds = [bound for row in manifest for bound in (row.first_id, row.last_id)]
    assert id_bounds[0] is None and id_bounds[1:] == sorted(id_bounds[1:])
    assert all(
        gzip.decompress(content).startswith(b"WARC/1.1\r\nWARC-Type: warcinfo")
        for content in files.values()
    )


def test_partial_write_is_unreadable_and_rerun_is_byte_identical(
    spark, archive, tmp_path
):
    ignore_unwritten = shutil.ignore_patterns("_SUCCESS", "*1.warc.gz")
    archive_dir = str(
        shutil.copytree(archive[0], tmp_path / "stopped", ignore=ignore_unwritten)
    )
    with pytest.raises(FileNotFoundError):
        read_archive(spark, archive_dir)
    pages = create_df(spark, PAGES[::-1], SCHEMA).repartition(5)
    assert sorted(write_archive(pages, archive_dir, SETTINGS).collect()) == archive[1]
    assert read_archive_files(archive_dir) == read_archive_files(archive[0])
    with pytest.raises(FileExistsError):
        write_archive(pages, archive_dir, SETTINGS)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_archive(create_df(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert read_archive(spark, str(tmp_path)).isEmpty()


def test_prevents_url_header_injection_and_detects_corruption():
    member = build_page_member(
        PageRef(1, "http://a/é b\r\nWARC-Type: x"),
        0,
        b"payload",
        None,
        SETTINGS.date,
        6,
    )
    assert [record.url for record in read_records(io.BytesIO(member))] == [
        "http://a/%C3%A9%20b%0D%0AWARC-Type:%20x"
    ]
    # Deliberately corrupt the record by altering its payload or truncating it.
    for corrupted in (
        gzip.decompress(member).replace(b"\npayload", b"\nPAYLOAD"),
        gzip.decompress(member)[:-6],
    ):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(gzip.compress(corrupted))))
