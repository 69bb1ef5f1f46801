"""Tests for WARC reading and writing. All pages and corrupt archives are synthetic."""

import gzip
import hashlib
import json

import pytest

from tests.llm.corpora import random_text, records
from wickwork.llm.warc import (
    INDEX_SUFFIX,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from wickwork.llm.warc_records import format_record
from wickwork.sources.tables import create_literal_table

COLUMNS = {
    "page_id": "bigint",
    "url": "string",
    "html": "string",
    "payload": "string",
    "key": "string",
}
LARGE = "é" * 500
SMALL = "x" * 999
TRICKY = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"

# (page_id, url, html, ID of the page its revisit record should refer to, if any)
PAGES = [
    (1, "http://a.example/", LARGE, 9),
    (9, "http://b.example/ü\r\nWARC-Type: forged", LARGE, None),
    (None, None, LARGE, 9),
    (1, "http://a.example/", LARGE, 9),
    (2, None, SMALL, None),
    (3, "", SMALL, None),
    (4, "http://c.example/", None, None),
    (5, "http://d.example/", TRICKY, None),
    (6, "http://e.example/", random_text(1, 700_000), None),
]


def round_trip(spark, base_dir, pages, **options):
    pages_df = create_literal_table(
        spark, COLUMNS, [(*page[:3], "mine", "mine") for page in pages]
    ).coalesce(1)
    written = records(write_archives(pages_df, f"{base_dir}/whole", **options))
    normalised = records(
        normalise_archives(spark, f"{base_dir}/whole", f"{base_dir}/seekable")
    )
    assert sorted(row["n_records"] for row in normalised) == sorted(
        row["n_records"] for row in written
    )
    return written, records(read_records(read_index(spark, f"{base_dir}/seekable")))


def test_pages_round_trip_through_write_normalise_and_read(spark, tmp_path):
    manifest, warc_records = round_trip(
        spark, tmp_path / "a b%20ü", PAGES, archive_bytes=3000
    )
    assert len(manifest) > 1 and len(warc_records) == len(PAGES)
    by_record_id = {dict(row["fields"])["warc-record-id"]: row for row in warc_records}
    for row in warc_records:
        fields = dict(row["fields"])
        _, _, html, original_id = next(
            page for page in PAGES if str(page[0]) == str(fields.get("page-id"))
        )
        payload = (html or "").encode()
        assert fields["warc-type"] == ("revisit" if original_id else "response")
        assert (
            fields["warc-payload-digest"] == f"sha1:{hashlib.sha1(payload).hexdigest()}"
        )
        assert dict(row["http_fields"])["content-length"] == str(len(payload))
        response_record = by_record_id[fields["warc-refers-to"]] if original_id else row
        assert response_record["payload"] == payload
        if original_id:
            assert (row["payload"], dict(response_record["fields"])["page-id"]) == (
                b"",
                str(original_id),
            )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert round_trip(spark, tmp_path, []) == ([], [])


def test_normalise_writes_one_gzip_member_per_record_and_isolates_corrupt_archives(
    spark, tmp_path
):
    blocks = [b"", TRICKY.encode(), bytes(range(256)) * 9000]
    raw_records = [
        format_record({"WARC-Target-URI": i}, block) for i, block in enumerate(blocks)
    ]
    stream = b"".join(raw_records)
    inputs = {
        "good": gzip.compress(stream),
        "deeper/odd-members": gzip.compress(stream[:50]) + gzip.compress(stream[50:]),
        "cut-stream": gzip.compress(stream)[:-200],
        "cut-record": gzip.compress(stream[:-200]),
        "no-gzip": stream,
        "no-warc": gzip.compress(b"<html>"),
    }
    (tmp_path / "in/deeper").mkdir(parents=True)
    for name, content in inputs.items():
        (tmp_path / f"in/{name}.warc.gz").write_bytes(content)

    for _ in range(2):
        manifest = records(
            normalise_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
        )
        outcomes = sorted(
            (row["n_records"] or 0, bool(row["error"])) for row in manifest
        )
        assert outcomes == [(0, True)] * 4 + [(3, False)] * 2
        assert (
            len([path for path in (tmp_path / "out").rglob("*") if path.is_file()]) == 4
        )
    for name in ("good", "deeper/odd-members"):
        content = (tmp_path / f"out/{name}.warc.gz").read_bytes()
        entries = map(
            json.loads,
            (tmp_path / f"out/{name}.warc.gz{INDEX_SUFFIX}").read_text().splitlines(),
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in entries
        ] == raw_records
        assert gzip.decompress(content) == stream
    filtered_df = read_records(read_index(spark, f"{tmp_path}/out").filter("url = '1'"))
    assert [row["payload"] for row in records(filtered_df)] == [blocks[1]] * 2


def test_rejects_target_inside_source_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
