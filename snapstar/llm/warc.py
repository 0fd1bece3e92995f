"""Web archives with a two-level capture index.

Pages are sorted by a key that begins with the reversed host, so pages of a site stand
together, and every task writes a range of keys as one WARC file of gzip members. Beside
it lies an index file: the range's sorted captures in compressed blocks of BLOCK_LINES,
and a directory with each block's first key. A lookup finds the files by their first and
last key, searches the directory, reads one block, and then only the captured bytes.

Of pages with the same payload, only one is stored; the others are revisit records that
refer to it.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapstar.llm.files import new_folder, open_folder, unique_name
from snapstar.llm.urls import host
from snapstar.sources.storage import materialize

BLOCK_LINES = 500
#: Payloads of fewer bytes are stored every time.
SMALLEST_SHARED = 100
#: Captures whose bytes lie this close are read together, up to the second number.
GAP, READ = 1 << 16, 1 << 22

_FILES = "first_key string, last_key string, archive string, index string, directory long"


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for ``http://www.example.com/path?query``. A URL
    without ``://`` has an empty host; a null one is like an empty one."""
    url = F.coalesce(url, F.lit(""))
    rest = F.regexp_replace(url, r"(?s)^.*?://[^/?#]*", "")
    return F.concat(F.array_join(F.reverse(F.split(host(url), r"\.")), ","), F.lit(")"), rest)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes a record for each row of ``pages`` (page_id, url, html) into ``folder`` and
    returns the top of the index, a row for each file.

    A null html is an empty payload. Of equal payloads of SMALLEST_SHARED bytes or more
    the one with the smallest page_id is stored, a null id counting as the greatest; of
    rows that repeat it one is. Other columns are ignored.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), html.alias("html"), F.sha2(html, 256).alias("digest"), url_key(F.col("url")).alias("key"))
    large = F.octet_length("html") >= SMALLEST_SHARED
    place = F.struct(F.col("page_id").isNull().alias("last"), "page_id", "url")
    shared = pages.where(large).groupBy("digest").agg(F.min(place).alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    pages = pages.join(materialize(shared, "shared-payloads"), "digest", "left").withColumn("again", F.col("stored").isNotNull() & ~place.eqNullSafe(F.col("stored")))
    pages = pages.select("key", "page_id", "url", "digest", F.octet_length("html").alias("size"), F.when(~F.col("again"), F.col("html")).alias("html"), F.col("stored.page_id").alias("refers_to"), "again")
    order = ["key", "page_id", "url", "digest"]
    dealt = pages.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(dealt.mapInArrow(_write(folder, datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")), _FILES), "archives")


def find_captures(files: DataFrame, folder: str, urls: DataFrame) -> DataFrame:
    """All captures of the distinct keys of ``urls`` (url): ``key``, ``page_id``,
    ``record_type``, ``refers_to``, ``payload_bytes``, ``payload_digest`` and, for stored
    ones, ``payload``. Keys without a capture give no row.

    What is broadcast has one row for each archive file, not for each page.
    """
    tops = sorted(files.collect())
    shared = urls.sparkSession.sparkContext.broadcast(([t.first_key for t in tops], [t.last_key for t in tops], [(t.archive, t["index"], t.directory) for t in tops]))
    wanted = urls.select(url_key(F.col("url")).alias("key")).distinct().mapInArrow(_files_of(shared), "file int, key string")
    # A number of its own keeps the partitions apart: they are small, but what they read is not.
    wanted = wanted.repartition(len(tops) or 1, "file").sortWithinPartitions("file", "key")
    schema = "key string, page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return wanted.mapInArrow(_read(shared, folder), schema)


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archives every page, then looks all of them up again: a row for each record."""
    pages, folder = spark.read.parquet(f"{root}/pages.parquet"), new_folder(spark, "archives")
    files = write_archives(pages, folder)
    found = find_captures(files, folder, pages.select("url"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


# --- writing ----------------------------------------------------------------


def record(page_id, url: str, date: str, digest: str, size: int, payload: bytes | None, refers_to) -> bytes:
    """One WARC record; without a payload it is a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if payload is None else 'response'}",
        f"WARC-Record-ID: <urn:page:{_text(page_id)}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if payload is None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{_text(refers_to)}>"]
    return "\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n"


def _text(page_id) -> str:
    return "" if page_id is None else str(page_id)


def _write(folder: str, date: str):
    def run(batches):
        system, path = open_folder(folder)
        archive, index = unique_name("pages", ".warc.gz"), unique_name("captures", ".idx.gz")
        offset, written, last = 0, 0, None
        first_key, lines, directory = None, [], []
        with system.open_output_stream(f"{path}/{archive}", compression=None) as records, system.open_output_stream(f"{path}/{index}", compression=None) as blocks:

            def flush():
                nonlocal written
                packed = gzip.compress("\n".join(json.dumps(line) for line in lines).encode(), 6, mtime=0)
                blocks.write(packed)
                directory.append([lines[0][0], written, len(packed)])
                written += len(packed)
                lines.clear()

            for batch in batches:
                for row in range(batch.num_rows):
                    key, page_id, url, digest, size, html, refers_to, again = (c[row].as_py() for c in batch.columns)
                    this = (page_id, url, digest)
                    again = again or (this == last and size >= SMALLEST_SHARED)
                    last = this
                    payload = None if again else html.encode()
                    packed = gzip.compress(record(page_id, url, date, digest, size, payload, refers_to), 6, mtime=0)
                    records.write(packed)
                    first_key = key if first_key is None else first_key
                    lines.append([key, offset, len(packed)])
                    offset += len(packed)
                    if len(lines) == BLOCK_LINES:
                        flush()
            if lines:
                flush()
            blocks.write(gzip.compress(json.dumps(directory).encode(), 6, mtime=0))
        if first_key is not None:
            columns = [[first_key], [key], [archive], [index], [written]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["first_key", "last_key", "archive", "index", "directory"])

    return run


# --- reading ----------------------------------------------------------------


def _files_of(shared):
    """The files whose range holds the key; a key's captures may go over several."""

    def run(batches):
        first_keys, last_keys, _ = shared.value
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = [(f, k) for k in keys for f in range(bisect_left(last_keys, k), bisect_right(first_keys, k))]
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in found], pa.int32()), pa.array([k for _, k in found], pa.string())], ["file", "key"])

    return run


class CaptureIndex:
    """The index file of one archive file."""

    def __init__(self, system, path: str, directory: int):
        self.source = system.open_input_file(path)
        self.source.seek(directory)
        self.directory = json.loads(gzip.decompress(self.source.read()))
        self.first_keys = [d[0] for d in self.directory]
        self.number, self.lines = -1, []

    def _block(self, number: int) -> list:
        if number != self.number:
            _, offset, length = self.directory[number]
            self.source.seek(offset)
            self.number, self.lines = number, [json.loads(x) for x in gzip.decompress(self.source.read(length)).split(b"\n")]
        return self.lines

    def find(self, key: str) -> Iterator[tuple[str, int, int]]:
        """Key, offset and length of each capture of the key."""
        for number in range(max(0, bisect_left(self.first_keys, key) - 1), bisect_right(self.first_keys, key)):
            lines = self._block(number)
            keys = [line[0] for line in lines]
            yield from lines[bisect_left(keys, key) : bisect_right(keys, key)]


def _read(shared, folder: str):
    def run(batches):
        system, path = open_folder(folder)
        tops, current, index, archive = shared.value[2], None, None, None
        for batch in batches:
            places = []
            for file, key in zip(batch.column("file").to_pylist(), batch.column("key").to_pylist()):
                if file != current:
                    yield from _rows(archive, places)
                    places, current = [], file
                    archive = system.open_input_file(f"{path}/{tops[file][0]}")
                    index = CaptureIndex(system, f"{path}/{tops[file][1]}", tops[file][2])
                places += index.find(key)
            yield from _rows(archive, places)

    return run


def _rows(archive, places: list) -> Iterator[pa.RecordBatch]:
    """Reads the captures, those that lie together at once."""
    group: list = []
    for place in [*places, None]:
        if group and (place is None or not 0 <= place[1] - group[-1][1] - group[-1][2] <= GAP or place[1] + place[2] - group[0][1] > READ):
            start = group[0][1]
            archive.seek(start)
            data = archive.read(group[-1][1] + group[-1][2] - start)
            rows = [(key, *parse(gzip.decompress(data[at - start : at - start + length]))) for key, at, length in group]
            types = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            names = ["key", "page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
            group = []
        group.append(place)


def parse(data: bytes) -> tuple:
    """Page id, record type, page referred to, payload size, digest and payload."""
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    ids = [int(i) if (i := fields.get(f, "").removeprefix("<urn:page:").rstrip(">")) else None for f in ("WARC-Record-ID", "WARC-Refers-To")]
    return ids[0], kind, ids[1], size, digest, payload if kind == "response" else None
