"""WARC archives of web pages with a two-level index of their captures.

Records are written as separate gzip members, so one can be read by its position alone.
Captures are sorted by a key that starts with the reversed host name.  The sorted lines
are cut into compressed blocks; each index file ends with a sparse directory of the first
key of every block.  A lookup finds the index file among their key ranges, the block by
binary search in the directory, the capture in the block, and then reads the record's
bytes from its archive.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.llm.storage import new_folder, open_folder, stored
from tideline.llm.texts import ROWS_AT_ONCE

# Equal payloads from this size on are stored once.
LEAST_SHARED_BYTES = 100
ARCHIVE_BYTES = 1 << 30
LINES_PER_BLOCK = 1000
CAPTURE = "key string, page_id bigint, file string, start bigint, length bigint"
RECORD = "page_id bigint, url string, record_type string, payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
PAGE_URN = "urn:page:"


def url_key(url: Column) -> Column:
    """Sort key of a URL: reversed lower-case host, then path and query; other texts sort by themselves.

    http://News.example.org:80/a?b#c becomes org,example,news)/a?b.  Null gives the empty key.
    """
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    rest = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^#]*)", 1)
    key = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.when(rest == "", "/").otherwise(rest))
    return F.coalesce(F.when(host == "", url).otherwise(key), F.lit(""))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{PAGE_URN}{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + json.dumps(url, ensure_ascii=False)[1:-1])  # no line breaks in headers
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{PAGE_URN}{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n", 6, mtime=0)


def _parse_record(member: bytes) -> tuple:
    data = gzip.decompress(member)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(n) if (n := fields.get(name, "").strip("<>").removeprefix(PAGE_URN)) else None
    url = fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "response":
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    else:
        size, digest, payload = int(http.rpartition(b": ")[2]), fields["WARC-Payload-Digest"].removeprefix("sha256:"), None
    return (number("WARC-Record-ID"), None if url is None else json.loads(f'"{url}"'), fields["WARC-Type"], size, digest,
            number("WARC-Refers-To"), payload)


def _write_archives(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """One archive or more per task.  Names are new in every attempt, so what a lost task left behind is never read."""
    files, path = open_folder(folder)
    out, name, start = None, "", 0
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            rows = []
            for r in batch.slice(first, ROWS_AT_ONCE).to_pylist():
                if out is None or start >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, start = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{path}/{name}", compression=None)
                record = _record(r["page_id"], r["url"], (r["html"] or "").encode(), r["digest"], r["refers_to"], date)
                out.write(record)
                rows.append((r["key"], r["page_id"], name, start, len(record)))
                start += len(record)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])],
                names=["key", "page_id", "file", "start", "length"])
    if out is not None:
        out.close()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html as WARC records under a shared folder; returns the captures.

    Of pages with equal html of at least LEAST_SHARED_BYTES bytes, those with the smallest
    page_id hold it as response and the others are revisits.  Null html is empty.
    """
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    pages = pages.select("page_id", "url", "html").withColumn("digest", F.sha2(F.coalesce("html", F.lit("")).cast("binary"), 256))
    shared = stored(pages.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("digest")
                    .agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    refers = F.when(F.col("page_id") > F.col("original"), F.col("original"))
    ready = pages.join(shared, "digest", "left").withColumns({"refers_to": refers, "key": url_key(F.col("url"))})
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(ready.mapInArrow(partial(_write_archives, folder=folder, date=date), CAPTURE), "captures")


def _write_index(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, path = open_folder(folder)
    name, out, at, directory, lines, last = f"{uuid.uuid4().hex}.idx", None, 0, [], [], ""

    def flush() -> None:
        nonlocal at
        block = zlib.compress("\n".join(map(json.dumps, lines)).encode())
        out.write(block)
        directory.append((lines[0][0], at, len(block)))
        at += len(block)
        lines.clear()

    for batch in batches:
        out = out or files.open_output_stream(f"{path}/{name}", compression=None)
        for r in batch.to_pylist():
            lines.append(last := tuple(r.values()))
            if len(lines) == LINES_PER_BLOCK:
                flush()
    if out is None:
        return
    if lines:
        flush()
    footer = zlib.compress(json.dumps(directory).encode())
    out.write(footer + len(footer).to_bytes(8, "big"))
    out.close()
    yield pa.RecordBatch.from_pydict({"file": [name], "first": [directory[0][0]], "last": [last[0]]})


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Sort captures into index files under a shared folder; returns (file, first, last) with their key ranges."""
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)
    by_key = captures.repartitionByRange("key", "page_id", "start").sortWithinPartitions("key", "page_id", "start")
    return stored(by_key.mapInArrow(partial(_write_index, folder=folder), "file string, first string, last string"), "index-files")


def _choose_files(batches: Iterator[pa.RecordBatch], ranges: list[tuple[bytes, bytes, str]]) -> Iterator[pa.RecordBatch]:
    firsts, lasts = [r[0] for r in ranges], [r[1] for r in ranges]
    for batch in batches:
        found = [(k, ranges[i][2]) for k in batch.column(0).to_pylist()
                 for i in range(bisect_left(lasts, k.encode()), bisect_right(firsts, k.encode()))]
        yield pa.RecordBatch.from_pydict({"key": pa.array([k for k, _ in found], pa.string()),
                                          "file": pa.array([f for _, f in found], pa.string())})


def _search(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[pa.RecordBatch]:
    files, path = open_folder(folder)
    for batch in batches:
        found = []
        for name, wanted in groupby(batch.to_pylist(), lambda r: r["file"]):
            with files.open_input_file(f"{path}/{name}") as f:
                size = f.size()
                footer = int.from_bytes(f.read_at(8, size - 8), "big")
                directory = json.loads(zlib.decompress(f.read_at(footer, size - 8 - footer)))
                firsts, held, lines, keys = [d[0].encode() for d in directory], -1, [], []
                for r in wanted:
                    key = r["key"].encode()
                    # the key may begin in the block before the first one that starts with it
                    for block in range(max(0, bisect_left(firsts, key) - 1), bisect_right(firsts, key)):
                        if block != held:
                            _, at, length = directory[block]
                            lines = [json.loads(x) for x in zlib.decompress(f.read_at(length, at)).split(b"\n")]
                            held, keys = block, [x[0].encode() for x in lines]
                        found += lines[bisect_left(keys, key):bisect_right(keys, key)]
        columns = zip(*found) if found else [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()])],
            names=["key", "page_id", "file", "start", "length"])


def _tasks(spark: SparkSession) -> int:
    """A fixed number of tasks: positions are few bytes but stand for much reading, so they must not be merged by size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def look_up(urls: DataFrame, url: str, index: DataFrame, folder: str) -> DataFrame:
    """Captures of the given URLs, each once; URLs that were never captured have none.

    Only the key ranges of the index files, as many as the index had partitions, pass the driver.
    """
    ranges = sorted((r["first"].encode(), r["last"].encode(), r["file"]) for r in index.collect())
    keys = urls.select(url_key(F.col(url)).alias("key")).distinct()
    placed = keys.mapInArrow(partial(_choose_files, ranges=ranges), "key string, file string")
    return placed.repartitionByRange(_tasks(urls.sparkSession), "file", "key").sortWithinPartitions("file", "key") \
        .mapInArrow(partial(_search, folder=folder), CAPTURE)


def _read(batches: Iterator[pa.RecordBatch], folder: str, with_payload: bool) -> Iterator[pa.RecordBatch]:
    files, path = open_folder(folder)
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    for batch in batches:
        for name, captures in groupby(batch.to_pylist(), lambda r: r["file"]):
            with files.open_input_file(f"{path}/{name}") as f:
                captures = list(captures)
                for first in range(0, len(captures), ROWS_AT_ONCE):
                    rows = [_parse_record(f.read_at(c["length"], c["start"])) for c in captures[first:first + ROWS_AT_ONCE]]
                    columns = list(zip(*rows))
                    if not with_payload:
                        columns[-1] = [None] * len(rows)
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def read_records(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records of some captures, read by position; a revisit has size and digest of the payload it refers to, but no payload."""
    return captures.select("file", "start", "length").repartitionByRange(_tasks(captures.sparkSession), "file", "start").sortWithinPartitions("file", "start") \
        .mapInArrow(partial(_read, folder=folder, with_payload=with_payload), RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, index the archives, and read every page back through the index."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    archives, indexes = new_folder(spark, "archives"), new_folder(spark, "capture-index")
    index = write_index(write_archives(pages, archives), indexes)
    return read_records(look_up(pages, "url", index, indexes), archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
