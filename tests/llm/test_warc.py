"""Test archive round trips and conformance to the WARC and seekable Zstandard formats."""

from __future__ import annotations

import hashlib
import io
import struct
from collections import Counter
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import PythonException

from burstwatch.llm import queries
from burstwatch.llm.seekable_zstd import FrameReader, FrameWriter
from burstwatch.llm.warc import WarcArchive
from tests.builders import to_multiset
from tests.llm.corpora import (
    generate_text,
    table,
    with_conflicting_columns,
    write_corpus,
)

PAGES = [
    (n, f"https://a.example/{n}?q=1", f"<p>{generate_text(n, 60)}</p>")
    for n in range(60)
]


def decompress(data: bytes) -> bytes:
    return (
        zstandard.ZstdDecompressor().stream_reader(data, read_across_frames=True).read()
    )


def test_seek_table_layout_matches_spec():
    file = io.BytesIO()
    contents = [b"first", b"", b"third" * 999]
    writer = FrameWriter(file)
    for content in contents:
        writer.append(content)
    writer.finish()
    data = file.getvalue()
    assert data[-41:-33] == bytes.fromhex("5e2a4d18 21000000")
    assert data[-9:] == bytes.fromhex("03000000 00 b1ea928f")
    compressed_sizes, decompressed_sizes = zip(*struct.iter_unpack("<II", data[-33:-9]))
    assert sum(compressed_sizes) == len(data) - 41 and decompressed_sizes == (
        5,
        0,
        4995,
    )
    assert [FrameReader(file).read(frame) for frame in (2, 1, 0)] == contents[::-1]
    assert decompress(data) == b"".join(contents)
    with pytest.raises(ValueError, match="seek table"):
        FrameReader(io.BytesIO(data[:-1]))


def test_edge_case_pages_round_trip(spark, tmp_path):
    # Synthetic edge cases, including a page whose URL and HTML mimic WARC record headers.
    edge_cases = [
        (None, None, None),
        (-1, "", ""),
        (70, "u", "é😀\x00" * 400_000),
        (71, "u", "twice"),
    ]
    edge_cases += [
        (71, "u", "twice"),
        (72, "u\r\nWARC-Type: é", "\r\n\r\nWARC/1.1\r\n\r\n"),
    ]
    pages_df = with_conflicting_columns(table(spark, PAGES + edge_cases, "pages"))
    archive = WarcArchive.write(
        pages_df, str(tmp_path), frame_bytes=2_000, frames_per_bundle=3
    )
    sanitized_urls = {
        None: "about:blank",
        "": "about:blank",
        edge_cases[-1][1]: "u%0D%0AWARC-Type:%20%C3%A9",
    }
    expected_pages = [
        (n, sanitized_urls.get(url, url), (html or "").encode())
        for n, url, html in PAGES + edge_cases
    ]
    assert to_multiset(
        archive.read(), "page_id", "url", "payload", "payload_digest"
    ) == Counter((*page, hashlib.sha1(page[2]).hexdigest()) for page in expected_pages)
    assert len(list(tmp_path.glob("bundles/*.warc.zst"))) > 3


def test_standard_zstd_decoder_reads_bundle_as_warc(spark, tmp_path):
    pages_df = table(spark, [(7, "http://a.example/", "<p>")], "pages")
    archive = WarcArchive.write(
        pages_df, str(tmp_path), captured_at=datetime(2024, 1, 2, tzinfo=timezone.utc)
    )
    (bundle,) = tmp_path.glob("bundles/*")
    assert decompress(bundle.read_bytes()).decode().split("\r\n") == [
        "WARC/1.1",
        "WARC-Type: response",
        f"WARC-Record-ID: <{archive.index().first().record_id}>",
        "WARC-Date: 2024-01-02T00:00:00Z",
        "WARC-Target-URI: http://a.example/",
        "WARC-Payload-Digest: sha1:MOW2KXALUIJKLMPY2WTQREDYR4AJOK7U",
        "Page-ID: 7",
        "Content-Type: application/http;msgtype=response",
        "Content-Length: 81",
        "",
        "HTTP/1.1 200 OK",
        "Content-Type: text/html; charset=utf-8",
        "Content-Length: 3",
        *["", "<p>", "", ""],
    ]


def test_record_lookup_reads_only_its_frame(spark, tmp_path):
    pages_df = table(spark, PAGES, "pages").coalesce(1)
    archive = WarcArchive.write(pages_df, str(tmp_path), frame_bytes=2_000)
    (bundle,) = tmp_path.glob("bundles/*")
    # Corrupt the first frame and add an orphaned file to simulate a lost executor.
    bundle.write_bytes(b"damaged!" + bundle.read_bytes()[8:])
    (bundle.parent / "abandoned.warc.zst").write_bytes(b"half a frame")
    lookup_df = archive.index().where("frame = 3 AND offset > 0")
    assert 0 < lookup_df.count() and to_multiset(
        archive.read(lookup_df), "page_id", "payload"
    ) == Counter(
        (row.page_id, PAGES[row.page_id][2].encode()) for row in lookup_df.collect()
    )
    with pytest.raises(PythonException, match="ZstdError"):
        archive.read().collect()


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_duplicates_of_at_least_1000_bytes_become_revisits_of_max_page_id(
    spark, tmp_path, broadcast
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    large, small = "é" * 500, "é" * 499 + "e"
    pages = [(n, "u", large) for n in (None, 1, 10, 10, 9)] + [
        (20, "u", small),
        (21, "u", small),
    ]
    archived_df = queries.archived_pages(
        spark, write_corpus(tmp_path, pages=[*pages, (30,)])
    )
    large, small, empty = (
        hashlib.sha1(text.encode()).hexdigest() for text in (large, small, "")
    )
    assert to_multiset(archived_df) == {
        **{(n, 1000, large, "revisit", 10): 1 for n in (None, 1, 9)},
        (10, 1000, large, "response", None): 2,
        **{(n, 999, small, "response", None): 1 for n in (20, 21)},
        (30, 0, empty, "response", None): 1,
    }
