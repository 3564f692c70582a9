"""WARC archives of web pages: writing with revisit records, and reading by index.

Archives are ordinary ``.warc.gz`` files with one gzip member per record. Writing
returns an index with each record's file, offset and length; reading takes any
selection of index rows, sorts them by place and fetches neighbours in one byte range,
so unselected records cost nothing. The archive folder may be any that pyarrow's file
systems open.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glowmart.llm.tables import stored
from glowmart.operators.joins import sized_broadcast

ARCHIVE_BYTES = 256 << 20  # a further file is begun from here on
RANGE_BYTES = 8 << 20  # read at once, at most, unless one record is longer
GAP_BYTES = 64 << 10  # unselected bytes that are read rather than skipped
ID_PREFIX = "urn:page:"
INDEX = "file string, offset long, length long, url string, digest string, record_type string"
RECORDS = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, is_revisit: bool, date: str) -> bytes:
    """One gzip member, dated ``date`` (UTC, as in 2020-01-31T12:00:00Z). A revisit carries the full payload's digest and no payload."""
    body = b"" if is_revisit else payload
    head = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        # A line break would end the header.
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "text/html",
        "Content-Length": str(len(body)),
    }
    if is_revisit:
        head["WARC-Refers-To"] = f"<{ID_PREFIX}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + body + b"\r\n\r\n", 4, mtime=0)


def parse(member: bytes) -> tuple:
    """The values of ``RECORDS`` in one gzip member."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])

    def page(name: str) -> int | None:
        number = fields.get(name, "").strip("<>").removeprefix(ID_PREFIX)
        return int(number) if number else None

    payload = rest[: int(fields["Content-Length"])]
    return page("WARC-Record-ID"), fields["WARC-Target-URI"], fields["WARC-Type"], page("WARC-Refers-To"), fields["WARC-Payload-Digest"].removeprefix("sha1:"), payload


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) below ``folder`` and return the index of what was written.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes the one
    with the smallest page_id is a response and the others revisit it; rows that
    repeat it are responses as well. A NULL html is an empty payload; a page
    without page_id is never revisited unless no equal page has one. A task that
    is run again writes files of its own, and only those that the index names count.
    All records bear ``date``, by default the time of the call.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    equal = (
        rows.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first IS NOT NULL").drop("n")
    )
    rows = rows.join(sized_broadcast(stored(equal, "equal-payloads")), "sha1", "left").select("page_id", "url", "payload", "first")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, offset = "", None, 0
        try:
            for batch in batches:
                index = []
                for page_id, url, payload, first in zip(*batch.columns):
                    if out is None or offset >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        path, offset = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
                        system, place = _open(path)
                        system.create_dir(place.rpartition("/")[0], recursive=True)
                        out = system.open_output_stream(place, compression=None)
                    page_id, url, payload, first = page_id.as_py(), url.as_py(), payload.as_py(), first.as_py()
                    is_revisit = first is not None and first != page_id
                    data = record(page_id, url, payload, first, is_revisit, date)
                    out.write(data)
                    index.append((path, offset, len(data), url, base32_sha1(payload), "revisit" if is_revisit else "response"))
                    offset += len(data)
                types = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string())
                columns = list(zip(*index)) or [()] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["file", "offset", "length", "url", "digest", "record_type"])
        finally:
            if out is not None:
                out.close()

    return stored(rows.mapInArrow(write, INDEX), "warc-index")


def _ranges(entries: Iterator[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Sorted (offset, length) entries in groups that are read at once."""
    group: list[tuple[int, int]] = []
    for offset, length in entries:
        if group and (offset - sum(group[-1]) > GAP_BYTES or offset + length - group[0][0] > RANGE_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """The records that ``index`` (file, offset, length) selects, with the columns of ``RECORDS``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for path, rows in groupby(entries, key=lambda row: row[0]):
            system, place = _open(path)
            with system.open_input_file(place) as archive:
                for group in _ranges(row[1:] for row in rows):
                    start = group[0][0]
                    data = archive.read_at(sum(group[-1]) - start, start)
                    found = [parse(data[a - start : a - start + n]) for a, n in group]
                    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary())
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], ["page_id", "url", "record_type", "refers_to", "digest", "payload"])

    stretch = F.floor(F.col("offset") / (4 * RANGE_BYTES))  # a long archive is read by several tasks
    dealt = index.select("file", "offset", "length").repartition("file", stretch).sortWithinPartitions("file", "offset")
    return dealt.mapInArrow(read, RECORDS)
