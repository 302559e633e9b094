"""WARC archives of web pages with a two-level capture index.

Every page becomes a gzip member of an archive: a response with its payload, or a
revisit that refers to the response with the same payload. The index sorts captures by
URL key (host labels reversed) into compressed blocks, in one file for each range of keys.
A file ends with a sparse directory: the first and last key and the place of each block. A
lookup of many URLs runs in tasks, which search the files, a file's directory and a block by
halves, and then read just the records. All files go to a folder that every executor reaches, under names that
no other task attempt uses; only files in the returned tables count.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import json
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprop.llm.common import stored, texts
from tabprop.llm.urls import host_key, url_host

LEVEL = 3
CAPTURE = "page_id bigint, url string, file string, offset bigint, length bigint"
INDEX = "first_key string, last_key string, file string, offset bigint, length bigint, n bigint"
PLACE = "file string, offset bigint, length bigint"
# What Arrow calls the stores that Hadoop names differently.
STORES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "/dbfs/"}


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path within."""
    for name, other in STORES.items():
        if path.startswith(name):
            path = other + path.removeprefix(name).lstrip("/")
    return fs.FileSystem.from_uri(path)


def _open(folder: str, name: str, files: dict):
    """An output file in ``folder``, opened once a task."""
    if name not in files:
        system, path = file_system(folder)
        system.create_dir(path, recursive=True)
        files[name] = system.open_output_stream(f"{path}/{name}", compression=None)
    return files[name]


@lru_cache(maxsize=64)
def _input(path: str):
    system, inner = file_system(path)
    return system.open_input_file(inner)


def read_range(path: str, offset: int, length: int) -> bytes:
    """The unpacked gzip member at one place of a file."""
    return gzip.decompress(_input(path).read_at(length, offset))


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """``page_id`` and ``refers_to`` of pages whose payload a page with a larger id also has."""
    body = F.coalesce("html", F.lit(""))
    hashed = pages.select("page_id", F.sha1(body.cast("binary")).alias("digest"), F.octet_length(body).alias("size")).where(
        F.col("size") >= least)
    last = hashed.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return hashed.join(last, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()


def _record(page_id: int | None, url: str | None, html: bytes, refers_to: int | None, date: str) -> bytes:
    name = "" if page_id is None else page_id
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else f"urn:page:{name}"
    digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + (html if refers_to is None else b"")
    kind = "response" if refers_to is None else "revisit"
    more = "" if refers_to is None else (
        f"WARC-Refers-To: <urn:page:{refers_to}>\r\n"
        "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n")
    return (f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:page:{name}>\r\nWARC-Date: {date}\r\n"
            f"WARC-Target-URI: {target}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{more}"
            f"Content-Type: application/http;msgtype=response\r\nContent-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """The record's type, ids, URL, payload digest (hex), payload size, and payload (None for revisits)."""
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = block[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)

    def page(name: str) -> int | None:
        number = fields.get(name, "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    revisit = fields["WARC-Type"] == "revisit"
    return {"type": fields["WARC-Type"], "page_id": page("WARC-Record-ID"), "refers_to": page("WARC-Refers-To"),
            "url": fields["WARC-Target-URI"], "payload": None if revisit else payload,
            "digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex() if revisit
            else hashlib.sha1(payload).hexdigest(),
            "size": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)}


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page to archives in ``folder``; the captures with their places.

    Of pages with equal payloads of at least ``least`` bytes, that with the largest id is a
    response and the others revisit it. A null html is an empty payload. Pages without an
    id are responses; repeated rows are written again. An empty table writes nothing.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name, at = {}, f"pages-{uuid.uuid4().hex}.warc.gz", 0
        for batch in batches:
            rows = []
            ids, urls, known = (batch.column(i).to_pylist() for i in (0, 1, 3))
            for page_id, url, html, refers_to in zip(ids, urls, texts(batch.column(2)), known):
                member = gzip.compress(_record(page_id, url, html or b"", refers_to, date), LEVEL, mtime=0)
                _open(folder, name, files).write(member)
                rows.append((page_id, url, f"{folder}/{name}", at, len(member)))
                at += len(member)
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64()))],
                ["page_id", "url", "file", "offset", "length"])
        for file in files.values():
            file.close()

    same = stored(revisits(pages, least), "revisits")
    wide = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html").join(same, "page_id", "left")
    return stored(wide.mapInArrow(run, CAPTURE), "captures")


def url_key(url: Column) -> Column:
    """Sorts captures by host, from the last label to the first, then by URL; null counts as empty."""
    return F.concat(host_key(url_host(url)), F.lit(" "), F.coalesce(url, F.lit("")))


def write_index(captures: DataFrame, folder: str, block: int = 3000) -> DataFrame:
    """Write the sorted blocks to ``folder``; a row for each index file with the place of its directory.

    There are at most as many files as shuffle partitions, whatever the number of captures.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, name, at, held, blocks, n = {}, f"index-{uuid.uuid4().hex}.gz", 0, [], [], 0

        def write(rows: list[dict]) -> dict:
            nonlocal at
            member = gzip.compress("\n".join(map(json.dumps, rows)).encode(), LEVEL, mtime=0)
            _open(folder, name, files).write(member)
            at += len(member)
            return {"file": f"{folder}/{name}", "offset": at - len(member), "length": len(member)}

        def flush(rows: list[dict]) -> None:
            blocks.append({"first_key": rows[0]["key"], "last_key": rows[-1]["key"], **write(rows)})

        for batch in batches:
            held += batch.to_pylist()
            n += batch.num_rows
            while len(held) >= block:
                flush(held[:block])
                held = held[block:]
        if held:
            flush(held)
        if blocks:
            place = {"first_key": blocks[0]["first_key"], "last_key": blocks[-1]["last_key"], **write(blocks), "n": n}
            yield pa.RecordBatch.from_pylist([place])
        for file in files.values():
            file.close()

    keyed = captures.select(url_key(F.col("url")).alias("key"), "*")
    # The hash lets one URL with very many captures fill several ranges.
    tie = F.xxhash64("page_id", "file", "offset")
    dealt = keyed.repartitionByRange("key", tie).sortWithinPartitions("key", tie)
    return stored(dealt.mapInArrow(run, INDEX), "index")


@lru_cache(maxsize=8)
def read_lines(file: str, offset: int, length: int) -> list[dict]:
    """The entries of an index block or of a file's directory."""
    return [json.loads(line) for line in read_range(file, offset, length).decode().split("\n")]


def covering(ranges: list[dict], key: str) -> Iterator[dict]:
    """Those of the sorted ranges that hold ``key``, found by halves."""
    at = bisect.bisect_left(ranges, key, key=lambda r: r["last_key"])
    while at < len(ranges) and ranges[at]["first_key"] <= key:
        yield ranges[at]
        at += 1


def in_batches(rows: Iterator[tuple], names: list[str]) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, 5000)):
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*some)], names)


def look_up(urls: DataFrame, index: DataFrame, payload: bool = False) -> DataFrame:
    """What the archives say of every capture of the given URLs, each read, unpacked and hashed again.

    ``urls`` has a column ``url``; repeated URLs are looked up once, a null one like an
    empty one, and unknown ones give no row. With ``payload``, responses bring their bytes.
    """
    files = urls.sparkSession.sparkContext.broadcast(
        sorted((r.asDict() for r in index.collect()), key=lambda r: (r["first_key"], r["last_key"])))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from in_batches(((key, b["file"], b["offset"], b["length"])
                               for batch in batches for key in batch.column(0).to_pylist()
                               for f in covering(files.value, key)
                               for b in covering(read_lines(f["file"], f["offset"], f["length"]), key)),
                              ["key", "file", "offset", "length"])

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for batch in batches:
                for row in batch.to_pylist():
                    lines = read_lines(row["file"], row["offset"], row["length"])
                    at = bisect.bisect_left(lines, row["key"], key=lambda c: c["key"])
                    while at < len(lines) and lines[at]["key"] == row["key"]:
                        yield tuple(lines[at][c] for c in ("file", "offset", "length"))
                        at += 1
        yield from in_batches(found(), ["file", "offset", "length"])

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "size", "digest", "type", "refers_to", *["payload"] * payload]
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for batch in batches:
            read = (parse_record(read_range(r["file"], r["offset"], r["length"])) for r in batch.to_pylist())
            found = [[r[n] for n in names] for r in read]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found) if found else [[]] * len(names), kinds)],
                ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", *["payload"] * payload])

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    wanted = keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(blocks, f"key string, {PLACE}")
    # Each block is read once; those of a URL with very many captures are spread.
    captures = wanted.repartition("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(places, PLACE)
    # Neighbours in an archive are read one after the other, a stretch of it a task.
    near = captures.repartition("file", F.shiftright("offset", 23)).sortWithinPartitions("file", "offset")
    return near.mapInArrow(records, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                                    "refers_to bigint" + ", payload binary" * payload)
