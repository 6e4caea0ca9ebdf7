"""Web pages as WARC records in ZIP-packaged archives, written and read in parallel.

Each archive is a ZIP file with two stored members: ``archive/data.warc.gz``,
in which every record is compressed on its own, and ``indexes/index.cdxj`` with
each record's place. A reader finds both through the ZIP directory and fetches
single records by byte range; nothing is unpacked.

Archives and their folder live on storage that all executors share. A task
writes under a new name and only names reported by finished tasks are used, so
a repeated task leaves at most an unused file behind.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.llm.storage import settle

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/index.cdxj"
_END, _END64_PLACE, _END64 = b"PK\x05\x06", b"PK\x06\x07", b"PK\x06\x06"


def mark_revisits(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", least_bytes: int = 100) -> DataFrame:
    """``page_id, url, html, digest, refers_to`` of every page.

    ``refers_to`` is the smallest id with an equal payload of at least
    ``least_bytes`` bytes, and NULL for that page itself and all others. A
    NULL payload is empty.
    """
    payload = F.coalesce(html_column, F.lit(""))
    rows = pages.select(F.col(id_column).cast("long").alias("page_id"), "url", payload.alias("html"),
                        F.sha2(payload.cast("binary"), 256).alias("digest"))
    first = (rows.where(F.octet_length("html") >= least_bytes).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return rows.join(first, "digest", "left").select(
        "page_id", "url", "html", "digest", F.when(F.col("first_id") != F.col("page_id"), F.col("first_id")).alias("refers_to"))


def _block(kind: str, headers: list[tuple[str, str | None]], body: bytes) -> bytes:
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *[f"{k}: {v}" for k, v in headers if v is not None], f"Content-Length: {len(body)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def warc_record(page_id: int | None, url: str | None, html: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record with its payload, or a revisit record without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    kind = "response" if refers_to is None else "revisit"
    headers = [("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date),
               ("WARC-Target-URI", url and quote(url, safe=":/?#[]@!$&'()*+,;=%~")), ("WARC-Payload-Digest", f"sha256:{digest}"),
               ("WARC-Refers-To", None if refers_to is None else f"<urn:page:{refers_to}>"),
               ("WARC-Profile", None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
               ("Content-Type", "application/http; msgtype=response")]
    return gzip.compress(_block(kind, headers, http + (html if refers_to is None else b"")), 6)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20) -> DataFrame:
    """Write marked pages to archives below ``folder``; returns their paths.

    A task starts a new archive after about ``archive_bytes``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        rows = ((r["page_id"], r["url"], r["html"].encode(), r["digest"], r["refers_to"]) for b in batches for r in b.to_pylist())
        row = next(rows, None)
        while row is not None:
            store, place = fs.FileSystem.from_uri(f"{folder}/{uuid.uuid4().hex}.wacz")
            store.create_dir(place.rpartition("/")[0], recursive=True)
            index, size = [], 0
            with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(zipfile.ZipInfo(WARC_MEMBER), "w", force_zip64=True) as member:
                    while row is not None and size < archive_bytes:
                        record = warc_record(*row, date)
                        member.write(record)
                        index.append(json.dumps({"id": row[0], "offset": size, "length": len(record)}))
                        size += len(record)
                        row = next(rows, None)
                archive.writestr(zipfile.ZipInfo(INDEX_MEMBER), "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{place.rpartition('/')[2]}"]), pa.array([len(index)], pa.int64())], ["path", "records"])
    return settle(pages.select("page_id", "url", "html", "digest", "refers_to").mapInArrow(run, "path string, records long"))


def zip_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member of a ZIP file.

    Reads the central directory through the end record, or through the ZIP64
    end record for large archives. A compressed member raises an error.
    """
    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65_557)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(_END)
    if end < 0:
        raise ValueError("not a ZIP archive")
    length, start = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20:end - 16] == _END64_PLACE:
        end64 = read(struct.unpack_from("<Q", tail, end - 12)[0], 56)
        if end64[:4] != _END64:
            raise ValueError("broken ZIP64 directory")
        length, start = struct.unpack_from("<QQ", end64, 40)
    directory, at, members = read(start, length), 0, {}
    while at < len(directory):
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, full, names, extras, comments = struct.unpack_from("<IIHHH", directory, at + 20)
        header, = struct.unpack_from("<I", directory, at + 42)
        name = directory[at + 46:at + 46 + names].decode()
        extra, wide = directory[at + 46 + names:at + 46 + names + extras], []
        while len(extra) >= 4:
            kind, own = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = list(struct.unpack_from(f"<{own // 8}Q", extra, 4))
            extra = extra[4 + own:]
        # Values that need 64 bits stand in the extra field, in this order.
        full, packed, header = [wide.pop(0) if v == 0xFFFFFFFF else v for v in (full, packed, header)]
        if method:
            raise ValueError(f"{name} is compressed; ranges need stored members")
        local = struct.unpack_from("<HH", read(header, 30), 26)
        members[name] = (header + 30 + sum(local), packed)
        at += 46 + names + extras + comments
    return members


def _headers(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, rest = block.partition(b"\r\n\r\n")
    return dict(line.partition(": ")[::2] for line in head.decode().split("\r\n")[1:]), rest


def read_record(data: bytes) -> dict:
    """Page, payload and kind of one compressed record; the payload is checked."""
    warc, rest = _headers(gzip.decompress(data))
    http, payload = _headers(rest[:int(warc["Content-Length"])])
    digest = warc["WARC-Payload-Digest"].partition(":")[2]
    if warc["WARC-Type"] == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {warc['WARC-Record-ID']} does not match its digest")
    page = {k: v and v[len("<urn:page:"):-1] for k, v in (("id", warc["WARC-Record-ID"]), ("refers", warc.get("WARC-Refers-To")))}
    return {"page_id": int(page["id"]) if page["id"] else None, "url": warc.get("WARC-Target-URI"),
            "payload_bytes": int(http["Content-Length"]), "payload_digest": digest, "record_type": warc["WARC-Type"],
            "refers_to": int(page["refers"]) if page["refers"] else None, "html": payload if warc["WARC-Type"] == "response" else None}


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """Every record of the archives in column ``path``, fetched by byte range.

    Gives ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to`` and, if asked for, the payload ``html`` (NULL for revisits).
    """
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), *([("html", pa.binary())] if with_payload else [])])

    def records(path: str) -> Iterator[dict]:
        store, place = fs.FileSystem.from_uri(path)
        with store.open_input_file(place) as file:
            members = zip_members(file, file.size())
            start, length = members[INDEX_MEMBER]
            file.seek(start)
            lines = file.read(length).splitlines()
            for line in lines:
                entry = json.loads(line)
                file.seek(members[WARC_MEMBER][0] + entry["offset"])
                yield read_record(file.read(entry["length"]))

    def run(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held, size = [], 0
                for record in records(path):
                    held.append({c: record[c] for c in schema.names})
                    size += 200 + (record["payload_bytes"] if with_payload else 0)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)
    spark_schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", html binary" * with_payload
    return archives.select("path").mapInArrow(run, spark_schema)
