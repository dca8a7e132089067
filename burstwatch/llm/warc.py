"""Archive web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a directory. ``bundles/`` holds ``.warc.zst`` files, in which records are grouped into
independent frames. ``index/`` is a Parquet table that maps each record's id to its bundle, its
frame and its offset within the frame, so fetching a record decompresses only one frame.

Every task attempt writes bundles under unique names, and Spark commits only one attempt's index
rows. A lost executor can thus leave an orphan file, but never a corrupt or duplicate record.
Executors access the files through ``pyarrow.fs``.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from burstwatch.llm.arrays import Batches, portions
from burstwatch.llm.seekable_zstd import FrameReader, FrameWriter
from burstwatch.operators.hot_keys import skew_aware_join
from burstwatch.sources.folders import Folder, ScratchSpace

# Constants defined by the WARC 1.1 specification.
_VERSION = "WARC/1.1"
_BLOCK_TYPE = "application/http;msgtype=response"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"

_PLACEHOLDER_URL = "about:blank"
_FRAMES_PER_READ = 16
_CHUNK_BYTES = 4 * 2**20
_INDEX_SCHEMA = "record_id string, page_id long, bundle string, frame long, offset long, length long"
_RECORDS_SCHEMA = """
    record_id string, record_type string, page_id long, url string, refers_to string,
    payload_digest string, payload binary"""


@dataclass(frozen=True)
class WarcArchive:
    """A WARC archive stored in a directory accessible to all executors."""

    spark: SparkSession
    path: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        path: str,
        min_revisit_bytes: int = 1000,
        frame_bytes: int = 2**18,
        frames_per_bundle: int = 4096,
        captured_at: datetime | None = None,
    ) -> WarcArchive:
        """Write a record for each row of ``page_id``, ``url`` and ``html`` to a new archive.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
        becomes a response record, and the others become revisit records that refer to it and have
        no payload. Null ids sort lowest, and ties go to the larger record id. Null HTML is written
        as an empty payload, and a null URL as ``about:blank``. Invalid URI characters are
        percent-encoded. Rows identical in all three columns are each stored, as the same record.

        Frames are flushed on reaching ``frame_bytes``. Records are never split, however large.
        """
        archive = cls(pages.sparkSession, path)
        bundles_dir = archive._bundles()
        bundles_dir.create()
        uri = bundles_dir.uri()
        schema = _arrow_schema(_INDEX_SCHEMA)
        captured_at_utc = (captured_at or datetime.now()).astimezone(timezone.utc)
        warc_date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

        def write_bundles(batches: Batches) -> Iterator[pa.RecordBatch]:
            chunks = portions(batches, "payload", _CHUNK_BYTES)
            records = (
                (row, _serialize_record(row, warc_date))
                for chunk in chunks
                for row in chunk.to_pylist()
            )
            frames = enumerate(_iter_frames(records, frame_bytes))
            for _, bundle in groupby(frames, lambda item: item[0] // frames_per_bundle):
                for entries in _write_bundle(uri, map(itemgetter(1), bundle)):
                    yield pa.RecordBatch.from_pylist(entries, schema)

        with ScratchSpace() as scratch:
            records = _with_revisits(pages, min_revisit_bytes, scratch)
            records.mapInArrow(write_bundles, _INDEX_SCHEMA).write.parquet(
                f"{path}/index"
            )
        return archive

    def index(self) -> DataFrame:
        """Read the index, which has one row per record.

        Columns: ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
        """
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.path}/index")

    def read(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records from the bundles, or those whose ``record_id`` is in ``record_ids``.

        Returns ``record_id``, ``record_type``, ``page_id``, ``url``, ``refers_to`` (a record id),
        ``payload_digest`` (the SHA-1 from the record header, in hex) and ``payload``, which is null
        for a revisit. A corrupt frame raises an error.
        """
        uri = self._bundles().uri()
        schema = _arrow_schema(_RECORDS_SCHEMA)

        def read_frames(batches: Batches) -> Iterator[pa.RecordBatch]:
            file_system, bundles_dir = FileSystem.from_uri(uri)
            entries = (entry for batch in batches for entry in batch.to_pylist())
            for bundle, bundle_entries in groupby(entries, itemgetter("bundle")):
                with file_system.open_input_file(f"{bundles_dir}/{bundle}") as file:
                    reader = FrameReader(file)
                    for frame_index, frame_entries in groupby(
                        bundle_entries, itemgetter("frame")
                    ):
                        content = reader.read(frame_index)
                        byte_ranges = map(itemgetter("offset", "length"), frame_entries)
                        records = [
                            _parse_record(content[offset : offset + length])
                            for offset, length in byte_ranges
                        ]
                        yield pa.RecordBatch.from_pylist(records, schema)

        entries = self.index()
        if record_ids is not None:
            entries = entries.join(record_ids.select("record_id"), "record_id", "semi")
        # Index entries are far smaller than their records, so AQE must not size partitions by them.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            entries.select("bundle", "frame", "offset", "length")
            .repartition(
                num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ)
            )
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read_frames, _RECORDS_SCHEMA)
        )

    def _bundles(self) -> Folder:
        return Folder(self.spark, self.path) / "bundles"


def _with_revisits(
    pages: DataFrame, min_bytes: int, scratch: ScratchSpace
) -> DataFrame:
    """Convert pages to records, setting ``refers_to`` on revisits to their response's id."""
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    record_hash = md5(to_json(struct("page_id", "url", "digest")))
    # Format as a name-based UUID: version 3 and variant 8 replace two hex digits of the MD5.
    record_id = regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-3$3-8$4-$5"
    )
    records = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("record_id", record_id)
    responses = scratch.store(
        records.where(octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "record_id")).alias("last"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
        .select("digest", col("last.record_id").alias("refers_to"))
    )
    joined = skew_aware_join(records, responses, ["digest"])
    return joined.withColumn("refers_to", nullif("refers_to", "record_id"))


def _iter_frames(
    records: Iterable[tuple[dict, bytes]], frame_bytes: int
) -> Iterator[list[tuple[dict, bytes]]]:
    frame, size = [], 0
    for row, record in records:
        frame.append((row, record))
        size += len(record)
        if size >= frame_bytes:
            yield frame
            frame, size = [], 0
    if frame:
        yield frame


def _write_bundle(
    uri: str, frames: Iterable[list[tuple[dict, bytes]]]
) -> Iterator[list[dict]]:
    """Write the frames to a new bundle and yield each frame's index entries."""
    file_system, bundles_dir = FileSystem.from_uri(uri)
    bundle = f"{uuid.uuid4().hex}.warc.zst"
    with file_system.open_output_stream(
        f"{bundles_dir}/{bundle}", compression=None
    ) as stream:
        writer = FrameWriter(stream)
        for frame_index, frame in enumerate(frames):
            content, entries = bytearray(), []
            for row, record in frame:
                location = {
                    "frame": frame_index,
                    "offset": len(content),
                    "length": len(record),
                }
                entries.append(row | location | {"bundle": bundle})
                content += record
            writer.append(content)
            yield entries
        writer.finish()


def _serialize_record(row: dict, warc_date: str) -> bytes:
    is_revisit = row["refers_to"] is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(row["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else row["payload"]
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(row["url"] or _PLACEHOLDER_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(row['digest'])).decode()}",
        "WARC-Refers-To": f"<{row['refers_to']}>" if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "Page-ID": row["page_id"],
        "Content-Type": _BLOCK_TYPE,
        "Content-Length": len(block),
    }
    return _format_header(_VERSION, fields) + block + _BLANK_LINE


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_record(record: bytes) -> dict:
    header, _, rest = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.split(": ", 1) for line in lines)
    block = rest.removesuffix(_BLANK_LINE)
    if version != _VERSION or len(block) != int(fields["Content-Length"]):
        raise ValueError("the index doesn't point to a whole WARC record")
    is_revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    return {
        "record_id": fields["WARC-Record-ID"].strip("<>"),
        "record_type": fields["WARC-Type"],
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "url": fields["WARC-Target-URI"],
        "refers_to": fields["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload_digest": base64.b32decode(digest).hex(),
        "payload": None if is_revisit else block.partition(_BLANK_LINE)[2],
    }


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
